-- uses: unify_members
SELECT * FROM unify_members
