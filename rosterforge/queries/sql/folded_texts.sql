-- uses: records
-- Names and addresses, case-folded and reduced to a-z0-9. The map holds the characters whose full case
-- folding has an ASCII letter that lower-casing does not give.
SELECT text, regexp_replace(
    array_to_string(list_transform(string_split(lower(text), ''), lambda c: coalesce(
        MAP {'ß': 'ss', 'ŉ': 'n', 'ſ': 's', 'ǰ': 'j', 'ẖ': 'h', 'ẗ': 't', 'ẘ': 'w', 'ẙ': 'y', 'ẚ': 'a',
            'ﬀ': 'ff', 'ﬁ': 'fi', 'ﬂ': 'fl', 'ﬃ': 'ffi', 'ﬄ': 'ffl', 'ﬅ': 'st', 'ﬆ': 'st'}[c], c
    )), ''), '[^a-z0-9]', '', 'g') AS folded
FROM (
    SELECT DISTINCT unnest([first_name_raw, last_name_raw, address_line1, city, state, zip]) AS text
    FROM records
    UNION SELECT relationship FROM relationship_codes
)
