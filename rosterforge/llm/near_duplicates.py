"""Group near-duplicate documents with an inverted index join on their MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative of each.
2. Index each document by its (coordinate, value) pairs and count the length of every posting list. Prefix
   filtering keeps only a document's rarest pairs: two documents above the match threshold must share one of
   them. Most documents share none.
3. Pack the remaining candidates into cells of bounded size, co-locating neighbours. Each task joins a cell
   with itself or with a cell that shares a posting list, counts collisions, verifies matches on the full
   shingle sets and returns a spanning forest.
4. The first pass compares a posting list's cells only with its first cell, which connects a group of any size
   in linear work. The second pass compares cells that still have documents outside the list's largest
   component with all its other cells. No match is lost, and only large clusters of similar but unconnected
   documents cost more than linear work.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterforge.llm import arrays
from rosterforge.llm.batches import (
    PORTION_BYTES,
    Blocks,
    Columns,
    add_columns,
    select_id_and_text,
    to_record_batch,
)
from rosterforge.llm.key_counts import resolve_counts, look_up_counts
from rosterforge.llm.signatures import MinHash
from rosterforge.llm.words import LOWER_CASE, Words
from rosterforge.scale.checkpoints import materialize_as_parquet
from rosterforge.scale.components import connected_components
from rosterforge.scale.groups import first_per_group, repartition_for_compute
from rosterforge.scale.joins import skewed_join

CELL_BYTES = 1 << 20

_DOCUMENTS_PER_TASK = 1_000_000
_TEXT_KEY = ["doc_id", "text_hash"]
_SIGNATURE_SCHEMA = "n_shingles long, set_digest binary, signature binary"


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest connected id) and `kept` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts as a
    single shingle; a null or blank text has no shingles and matches nothing. Rows with the same id are treated
    as one document with the matches of all its texts. A row with a null id matches nothing and is kept with a
    null component. No other column is read or returned. `cell_bytes` affects performance only.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    signatures = materialize_as_parquet(
        _compute_signatures(texts, minhash), "signatures"
    )
    valid_signatures = signatures.filter(
        F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    )
    representatives = valid_signatures.groupBy("set_digest").agg(
        F.min("doc_id").alias("a")
    )
    exact_edges = skewed_join(
        valid_signatures, representatives, ["set_digest"], "inner"
    ).select("a", F.col("doc_id").alias("b"))

    prefixes = _build_prefix_postings(
        first_per_group(valid_signatures, ["set_digest"], _TEXT_KEY), minhash
    )
    # The id tables below are far smaller than the corpus, so coalesce them to avoid writing many small files.
    num_partitions = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        signatures.count() // _DOCUMENTS_PER_TASK,
    )

    def checkpoint(df: DataFrame, name: str) -> DataFrame:
        return materialize_as_parquet(df.coalesce(num_partitions), name)

    cells = checkpoint(_pack_cells(prefixes, cell_bytes), "cells")
    postings = checkpoint(
        prefixes.join(cells, _TEXT_KEY).select("list", "cell", "doc_id"), "postings"
    )
    members = materialize_as_parquet(
        texts.join(cells.hint("shuffle_hash"), _TEXT_KEY).distinct().drop("text_hash"),
        "members",
    )

    cell_pairs = checkpoint(_initial_cell_pairs(postings), "tiles")
    edges = _find_component_edges(
        members.withColumn("component_id", F.col("doc_id")),
        cell_pairs,
        minhash,
        num_partitions,
    )
    components = checkpoint(
        _find_components(
            checkpoint(edges.union(exact_edges.filter("a != b")), "links")
        ),
        "components",
    )
    unresolved_pairs = checkpoint(
        _unresolved_cell_pairs(_with_component(postings, components)).subtract(
            cell_pairs
        ),
        "tiles",
    )
    if not unresolved_pairs.isEmpty():
        edges = checkpoint(
            _find_component_edges(
                _with_component(members, components),
                unresolved_pairs,
                minhash,
                num_partitions,
            ),
            "links",
        )
        components = checkpoint(_find_components(edges.union(components)), "components")

    grouped = _with_component(signatures.select("doc_id", "n_shingles"), components)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per group found by `group_near_duplicates`, with all columns unchanged.

    The row with the group's smallest id is kept, with ties broken by text in descending order. All rows with
    a null id are kept.
    """
    duplicate_ids = (
        group_near_duplicates(documents, minhash)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    remaining = rows.filter(F.isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = first_per_group(remaining, ["doc_id"], [F.col("row.text").desc()])
    return deduplicated.unionByName(rows.filter(F.isnull("doc_id"))).select("row.*")


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_batch_signatures(batch: pa.Array) -> Columns:
        words = Words(batch, LOWER_CASE)
        starts, _, hashes = words.shingles(minhash.shingle_words)
        shingle_sets = [
            _distinct_hashes(doc_hashes)
            for doc_hashes in np.split(
                hashes, np.searchsorted(starts, words.offsets[1:-1])
            )
        ]
        sizes = np.array([*map(len, shingle_sets)])
        signatures = minhash.sign(
            np.concatenate(shingle_sets), arrays.lengths_to_offsets(sizes[sizes > 0])
        )
        return {
            "n_shingles": sizes,
            "set_digest": pa.array([*map(xxhash.xxh3_128_digest, shingle_sets)]),
            "signature": arrays.binaries(
                signatures, arrays.lengths_to_offsets(sizes > 0) * minhash.coordinates
            ),
        }

    row_bytes = F.octet_length("text") + 8 * minhash.coordinates
    return add_columns(
        texts.withColumn("weight", row_bytes),
        F.col("text"),
        compute_batch_signatures,
        _SIGNATURE_SCHEMA,
    ).drop("text")


def _distinct_hashes(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _build_prefix_postings(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Build the postings for each document's prefix, skipping posting lists with a single document."""

    def get_posting_keys(block: pa.RecordBatch) -> np.ndarray:
        return arrays.flat_bytes(block["signature"])[0].view(np.uint64)

    def select_prefixes(block: pa.RecordBatch, key_counts: pa.RecordBatch) -> Columns:
        keys = get_posting_keys(block).reshape(len(block), -1)
        counts = resolve_counts(keys.ravel(), key_counts).reshape(keys.shape)
        rarest = np.lexsort((keys, counts))[:, : minhash.prefix_length]
        rows, positions = np.nonzero(np.take_along_axis(counts, rarest, axis=1) > 1)
        postings = block.select(["doc_id", "text_hash", "weight"]).take(rows)
        return postings.append_column(
            "list", pa.array(keys[rows, rarest[rows, positions]].view(np.int64))
        )

    blocks = Blocks.of(
        signatures, ("set_digest",), F.lit(8 * minhash.coordinates), PORTION_BYTES
    )
    schema = "list long, doc_id long, text_hash long, weight long"
    return materialize_as_parquet(
        blocks.apply_with(
            look_up_counts(blocks, get_posting_keys), select_prefixes, schema
        ),
        "prefixes",
    )


def _pack_cells(prefixes: DataFrame, cell_bytes: int) -> DataFrame:
    """Bucket candidates by the smallest id in their posting lists, and hash-partition large buckets into cells."""
    list_stats = prefixes.groupBy("list").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("length")
    )
    candidates = skewed_join(
        prefixes, list_stats.filter("length > 1"), ["list"], "inner"
    )
    buckets = candidates.groupBy(*_TEXT_KEY, "weight").agg(F.min("head").alias("home"))
    cell_counts = buckets.groupBy("home").agg(
        F.ceil(F.sum("weight") / cell_bytes).alias("parts")
    )
    cell = F.xxhash64("home", F.pmod("text_hash", "parts")).alias("cell")
    return skewed_join(buckets, cell_counts, ["home"], "inner").select(*_TEXT_KEY, cell)


def _initial_cell_pairs(postings: DataFrame) -> DataFrame:
    """Pair each cell with itself and with the first cell of each of its posting lists."""
    cells = postings.select("list", "cell").distinct()
    first_cells = cells.groupBy("list").agg(F.min("cell").alias("first"))
    pairs = skewed_join(cells, first_cells, ["list"], "inner")
    return _distinct_cell_pairs(
        pairs.withColumn("other", F.explode(F.array("cell", "first")))
    )


def _unresolved_cell_pairs(postings: DataFrame) -> DataFrame:
    """Pair each cell that has a document outside a posting list's largest component with all that list's cells."""
    cell_sizes = postings.groupBy("list", "component_id", "cell").count()
    component_sizes = cell_sizes.groupBy("list", "component_id").agg(
        F.sum("count").alias("size")
    )
    largest = component_sizes.groupBy("list").agg(
        F.max(F.struct("size", "component_id")).alias("largest")
    )
    unresolved = skewed_join(cell_sizes, largest, ["list"], "inner").filter(
        "component_id != largest.component_id"
    )
    unresolved_cells = unresolved.select(
        "list", F.col("cell").alias("other")
    ).distinct()
    return _distinct_cell_pairs(
        skewed_join(
            cell_sizes.select("list", "cell").distinct(),
            unresolved_cells,
            ["list"],
            "inner",
        )
    )


def _distinct_cell_pairs(pairs: DataFrame) -> DataFrame:
    low = F.least("cell", "other")
    high = F.greatest("cell", "other")
    return pairs.select(low.alias("low"), high.alias("high")).distinct()


def _find_component_edges(
    members: DataFrame, cell_pairs: DataFrame, minhash: MinHash, num_partitions: int
) -> DataFrame:
    """Return the component edges (`a`, `b`) found within each cell pair, in `num_partitions` partitions."""

    def join_cell_pair(group: pa.Table) -> pa.Table:
        cells, sizes = np.unique(group["cell"], return_counts=True)
        is_probe_side = group["cell"].to_numpy() != cells[sizes.argmax()]
        # A single cell is self-joined. With two cells, the smaller one is the probe side.
        group = to_record_batch(
            group.take(np.lexsort((group["doc_id"].to_numpy(), is_probe_side)))
        )
        candidate_counts = (
            np.sort(is_probe_side) * sizes.max()
            if len(cells) > 1
            else np.arange(len(group))
        )
        edges = minhash.link(
            group["text"], group["component_id"].to_numpy(), candidate_counts
        )
        return pa.table([*np.array(edges, np.int64).reshape(-1, 2).T], ["a", "b"])

    pairs_by_cell = cell_pairs.withColumn(
        "cell", F.explode(F.array_distinct(F.array("low", "high")))
    )
    pair_members = repartition_for_compute(
        members.join(pairs_by_cell, "cell"), "low", "high"
    )
    return (
        pair_members.groupBy("low", "high")
        .applyInArrow(join_cell_pair, "a long, b long")
        .repartition(num_partitions)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return (
        connected_components(edges)
        .select("node", "root")
        .toDF("doc_id", "component_id")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components, "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
