"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are grouped, and each group is indexed by the union of its shingles. A document's
overlap with that union is an upper bound on its overlap with any member, so most groups are pruned
before verification. See Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search"
(2021); here the groups come from a MinHash instead of a learned model. The matrix is used twice:

1. Its row sums identify shingles unique to one group. A document with too many of those can only
   match within its initial (*home*) group, which is verified locally in its block.
2. The remaining *candidates* are regrouped and probe the matrix with their rarest shingles.

Only the edges needed for connected components are emitted. A large cluster of near-duplicates is
linked to its most representative member, and groups connected that way are never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feedloom.llm.arrays import (
    combine_hashes,
    distinct,
    mix64,
    lengths_to_offsets,
    expand_ranges,
)
from feedloom.llm.blocks import (
    BLOCK_BYTES,
    ROW_OVERHEAD_BYTES,
    KeyFrequencyCounter,
    assign_block,
    count_blocks,
)
from feedloom.llm.columns import doc_id, text_bytes
from feedloom.llm.texts import Texts, Words, iter_text_slices
from feedloom.operators.components import connected_components
from feedloom.operators.groups import (
    SALT_BUCKETS,
    broadcast_if_small,
    skew_aware_join,
    union_all,
)
from feedloom.session import materialize

GROUP_MEMBERS = 128

# Home groups are verified locally and never shuffled, so they can be larger by this factor.
HOME_GROUP_FACTOR = 4

# Documents with more shingles than this count as multiple members when sizing a stored group.
MEMBER_SHINGLES = 512

# Verifying a group multiplies a member-by-shingle matrix in chunks of this many columns.
STRIP_SHINGLES = 4096

MEMBERS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "linked_to": pa.int64(),
        "key": pa.int64(),
        "shingles": pa.list_(pa.int64()),
    }
)
MEMBERS_TYPE = "doc_id long, size long, linked_to long, key long, shingles array<long>"


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_members: int = GROUP_MEMBERS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected
    component. Text is split on whitespace with ASCII letters lowercased, and shingles are compared
    by 64-bit hash. ``group_members`` and ``block_bytes`` affect the plan but not the result.

    A text shorter than ``shingle_words`` is a single shingle. Null or blank texts have no shingles
    and never match. Texts are never truncated. Rows with a null id are dropped. Rows that share an
    id are treated as one document, with the edges of all its texts and the size of the largest.
    Empty input gives empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    join = _JaccardJoin(
        shingle_words, Fraction(threshold).limit_denominator(10**6), group_members
    )
    texts = documents.select(doc_id(), text_bytes()).dropna(subset="doc_id")
    members = materialize(join.open_home_groups(texts, block_bytes))
    groups = materialize(join.regroup(members.where(col("key").isNotNull())))
    edges = [
        members.select("doc_id", "linked_to"),
        groups.select(explode("members.doc_id"), "family").toDF("doc_id", "linked_to"),
        join.open_groups(groups, join.qualifying_groups(groups)),
    ]
    roots = connected_components(union_all(edges).dropna()).toDF("doc_id", "root")
    sizes = members.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    return sizes.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the smallest ``doc_id`` per ``cluster_near_duplicates`` component, with all columns.

    Rows with a null id are kept. Rows that share an id are kept or dropped together.
    """
    components = cluster_near_duplicates(documents, **options)
    duplicate_ids = components.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
        documents.schema
    )


@dataclass(frozen=True)
class _JaccardJoin:
    shingle_words: int
    threshold: Fraction
    group_members: int

    def is_link(self, overlap, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts columns or arrays."""
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return ceil((size + other_size) * numerator / (numerator + denominator))

    def open_home_groups(self, texts: DataFrame, block_bytes: int) -> DataFrame:
        """Link documents within each home group, and set ``key`` and ``shingles`` for candidates.

        A group's documents share a MinHash and a block. Skewed MinHash values are salted across as
        many blocks as needed.
        """
        n_blocks = count_blocks(texts, block_bytes)
        n_parts = ceil(F.sum("bytes") / (block_bytes / 4)).alias("parts")
        sizes = self._with_min_hash(texts, "min_hash long, bytes long")
        skewed_keys = sizes.groupBy("min_hash").agg(n_parts).where(col("parts") > 1)
        salt = pmod(xxhash64("doc_id"), col("parts"))
        hashed = self._with_min_hash(texts, "min_hash long, doc_id long, text binary")
        blocks = skew_aware_join(
            hashed, skewed_keys, ["min_hash"], spread_by=["doc_id"], how="left"
        ).select("doc_id", "text", assign_block(n_blocks, "min_hash", salt))
        counter = KeyFrequencyCounter(n_blocks)

        def process_block(block: pa.Table, frequencies: pa.Table) -> pa.Table:
            return _DocumentBlock(self, block).members(counter, frequencies)

        frequencies = counter.take(
            blocks, lambda block: _DocumentBlock(self, block).unions
        )
        return (
            blocks.groupBy("block")
            .cogroup(frequencies)
            .applyInArrow(process_block, MEMBERS_TYPE)
        )

    def regroup(self, candidates: DataFrame) -> DataFrame:
        """Build bounded-size groups with their ``members`` and the ``union`` of their shingles.

        A group's members share a key and a ``family``, which may be null. A family is a set of
        documents already connected through hubs and home groups, identified by one of their ids.
        ``reach`` is the largest set size that any member has enough shared shingles to match.
        """
        with_hubs = materialize(self._meet_hubs(candidates))
        hub_edges = with_hubs.select("linked_to", "hub").dropna().distinct()
        families = (
            hub_edges.select("linked_to")
            .distinct()
            .join(
                connected_components(hub_edges).toDF("linked_to", "root"),
                "linked_to",
                "left",
            )
            .select("linked_to", coalesce("root", "linked_to").alias("family"))
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = floor(
            F.size("shingles").cast("long") * (numerator + denominator) / numerator
        ) - col("size")
        return (
            with_hubs.join(families, "linked_to", "left")
            .groupBy(xxhash64("key", "part", "family").alias("group"), "family")
            .agg(
                collect_list(struct("doc_id", "size", "shingles")).alias("members"),
                F.min("size").alias("smallest"),
                F.max("size").alias("largest"),
                F.max(max_match_size).alias("reach"),
            )
            .withColumn("union", array_distinct(flatten("members.shingles")))
        )

    def qualifying_groups(self, groups: DataFrame) -> DataFrame:
        """Pair each query group (``asking``) with every ``group`` whose union has enough probe hits.

        Uses prefix filtering, with the smaller document of a pair as the query. It can miss only a
        limited number of shingles, and probes with twice that many of its rarest. Probes are joined
        to families first and then to their groups, so groups in the same family are never paired.
        """
        n_shared = F.size("shingles")
        max_misses = n_shared - self.least_overlap(col("size"), col("size"))
        n_probes = least(n_shared, 2 * max_misses + 2).cast("int")
        query_group = struct("group", "family", "smallest", "reach").alias("asker")
        probes = (
            groups.select(query_group, inline("members"))
            .where(max_misses >= 0)
            .groupBy("asker")
            .agg(
                flatten(collect_list(F.slice("shingles", 1, n_probes))).alias(
                    "shingle"
                ),
                F.min(n_probes - max_misses).alias("least_hits"),
            )
            .withColumn("shingle", explode(array_distinct("shingle")))
        )
        # The family can be null, so use its hash as a null-safe join key.
        entries = groups.withColumns(
            {"shingle": explode("union"), "kin": xxhash64("family")}
        )
        probe_shingles = probes.select("shingle").distinct()
        matrix = skew_aware_join(
            entries, probe_shingles, ["shingle"], spread_by=["group"], how="left_semi"
        )
        families = matrix.groupBy("shingle", "kin", "family").agg(
            F.min("smallest").alias("smallest"), F.max("reach").alias("reach")
        )
        is_cross_family = coalesce(col("family") != col("asker.family"), lit(True))
        size_filter = expr("smallest <= asker.reach AND asker.smallest <= reach")
        return (
            probes.join(families, "shingle")
            .where(is_cross_family & size_filter)
            .select("asker", "least_hits", "shingle", "kin")
            .join(matrix, ["shingle", "kin"])
            .where(size_filter)
            .groupBy(col("asker.group").alias("asking"), "group", "least_hits")
            .count()
            .where(col("count") >= col("least_hits"))
            .select("asking", "group")
        )

    def open_groups(self, groups: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify query documents against a group's members if they pass its union overlap bound."""

        def passes_bounds(query: Column) -> Column:
            max_overlap = F.size(array_intersect("union", query["shingles"]))
            min_overlap = self.least_overlap(
                query["size"], greatest(query["size"], "smallest")
            )
            return (query["size"] <= col("largest")) & (max_overlap >= min_overlap)

        def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for documents in batch["opened"]:
                    ids, sizes, shingles = documents.values.flatten()
                    sets = [entry.values.to_numpy() for entry in shingles]
                    roots = self.leaders(sets, sizes.to_numpy())
                    yield pa.record_batch(
                        [ids, ids.take(roots)], ["doc_id", "linked_to"]
                    )

        queries = groups.select(
            col("group").alias("asking"), col("members").alias("queries")
        )
        return (
            pairs.join(queries, "asking")
            .join(groups, "group")
            .select(
                "members",
                explode(array(F.filter("queries", passes_bounds))).alias("queries"),
            )
            .where(F.size("queries") > 0)
            .select(concat("members", "queries").alias("opened"))
            .mapInArrow(emit_edges, "doc_id long, linked_to long")
        )

    def leaders(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Return the smallest index in each set's connected component within ``sets``."""
        rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        entries = np.concatenate(sets)
        _, shingle_ids, counts = np.unique(
            entries, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        rows = rows[is_shared]
        columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
        n_columns = np.count_nonzero(counts > 1)
        overlaps = np.zeros((len(sets), len(sets)), np.int64)
        for start in range(0, n_columns, STRIP_SHINGLES):
            in_chunk = (columns >= start) & (columns < start + STRIP_SHINGLES)
            chunk = np.zeros(
                (len(sets), min(STRIP_SHINGLES, n_columns - start)), np.float32
            )
            chunk[rows[in_chunk], columns[in_chunk] - start] = 1
            overlaps += (chunk @ chunk.T).astype(np.int64)
        adjacency = self.is_link(overlaps, sizes[:, None], sizes) | np.eye(
            len(sets), dtype=bool
        )
        roots = np.arange(len(sets))
        while (
            (min_roots := np.where(adjacency, roots, len(sets)).min(axis=1)) < roots
        ).any():
            roots = min_roots[min_roots]
        return roots

    def shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes, including duplicates, and the offsets of each text."""
        words = Words.between_spaces(texts.lower_ascii())
        n_words = np.diff(words.offsets)
        starts = lengths_to_offsets(np.maximum(n_words, self.shingle_words))
        padded = np.zeros(starts[-1], np.uint64)
        padded[expand_ranges(starts[:-1], n_words)] = words.hashes
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        hashes = combine_hashes(padded, range(self.shingle_words))[
            expand_ranges(starts[:-1], counts)
        ]
        return mix64(hashes), lengths_to_offsets(counts)

    def _meet_hubs(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's partition within its key (``part``), and its ``hub`` if they match.

        A key's hub is the candidate with the smallest fraction of unshared shingles.
        """
        size, shingles = col("size"), col("shingles")
        unshared_ratio = (1 - F.size(shingles) / size).alias("own_share")
        key_stats = materialize(
            candidates.groupBy("key").agg(
                F.min(struct(unshared_ratio, "linked_to", "size", "shingles")).alias(
                    "hub"
                ),
                ceil(F.sum(ceil(size / MEMBER_SHINGLES)) / self.group_members).alias(
                    "parts"
                ),
            )
        )
        skewed_keys = key_stats.where(col("parts") > 1).drop("hub")
        partition = zeroifnull(pmod(xxhash64("doc_id", "key"), col("parts")))
        salts = sequence(lit(0), least("parts", lit(SALT_BUCKETS)) - 1)
        overlap = F.size(array_intersect(shingles, "hub.shingles")).cast("long")
        hub = when(self.is_link(overlap, size, col("hub.size")), col("hub.linked_to"))
        return (
            skew_aware_join(
                candidates, skewed_keys, ["key"], spread_by=["doc_id"], how="left"
            )
            .withColumns({"part": partition, "salt": partition % SALT_BUCKETS})
            .join(
                key_stats.select("key", "hub", explode(salts).alias("salt")),
                ["key", "salt"],
            )
            .select(*candidates.columns, "part", hub.alias("hub"))
        )

    def _with_min_hash(self, texts: DataFrame, schema: str) -> DataFrame:
        """Add ``min_hash`` and ``bytes``, then select the columns in ``schema``."""
        column_names = [field.split()[0] for field in schema.split(",")]

        def add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, text_slice in iter_text_slices(batches):
                hashes, offsets = self.shingles(text_slice)
                has_words = np.diff(offsets) > 0
                # Texts without words never match, so use their ids as the hash to avoid skew.
                min_hashes = batch["doc_id"].to_numpy().copy()
                min_hashes[has_words] = np.minimum.reduceat(
                    hashes, offsets[:-1][has_words]
                )
                with_bytes = batch.append_column(
                    "bytes", pa.array(np.diff(text_slice.offsets) + ROW_OVERHEAD_BYTES)
                )
                yield with_bytes.append_column("min_hash", pa.array(min_hashes)).select(
                    column_names
                )

        return texts.mapInArrow(add_min_hash, schema)


class _DocumentBlock:
    """One block's documents, split into home groups. Identical shingle sets are deduplicated."""

    def __init__(self, join: _JaccardJoin, block: pa.Table):
        block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.join = join
        self.ids = block["doc_id"].to_numpy()
        self.sets = []
        for _, texts in Texts.of(block["text"]).slices():
            hashes, offsets = join.shingles(texts)
            self.sets += [
                distinct(hashes[start:end]) for start, end in pairwise(offsets)
            ]
        self.sizes = np.array([len(shingles) for shingles in self.sets])

        first_row_by_set: dict[bytes, int] = {}
        self.original = [
            (
                first_row_by_set.setdefault(shingles.tobytes(), row)
                if len(shingles)
                else row
            )
            for row, shingles in enumerate(self.sets)
        ]
        sorted_rows = sorted(
            first_row_by_set.values(),
            key=lambda row: (self.sets[row][0], self.sizes[row]),
        )
        self.groups = [
            np.array(group)
            for _, bucket in groupby(sorted_rows, key=lambda row: self.sets[row][0])
            for group in batched(bucket, HOME_GROUP_FACTOR * join.group_members)
        ]
        unions = [self._union(group) for group in self.groups]
        self.unions = np.concatenate([np.zeros(0, np.uint64), *unions])
        self.offsets = lengths_to_offsets([len(union) for union in unions])

    def members(self, counter: KeyFrequencyCounter, frequencies: pa.Table) -> pa.Table:
        """Return one row per document. Candidates list their cross-group shingles, rarest first."""
        magnitudes = counter.magnitudes(self.unions, frequencies)
        roots = np.arange(len(self.ids))
        keys = [None] * len(self.ids)
        shared_shingles = [None] * len(self.ids)
        for group, (start, end) in zip(self.groups, pairwise(self.offsets)):
            if len(group) > 1:
                sets = [self.sets[row] for row in group]
                roots[group] = group[self.join.leaders(sets, self.sizes[group])]
            for row in group:
                shingles = self.sets[row]
                doc_magnitudes = magnitudes[start:end]
                if len(group) > 1:
                    doc_magnitudes = doc_magnitudes[
                        np.searchsorted(self.unions[start:end], shingles)
                    ]
                max_overlap = np.count_nonzero(doc_magnitudes > 1)
                if self.join.is_link(max_overlap, len(shingles), max_overlap):
                    frequency_order = np.argsort(doc_magnitudes, kind="stable")[
                        -max_overlap:
                    ]
                    shared_shingles[row] = shingles[frequency_order].view(np.int64)
                    keys[row] = _median_frequency_min_hash(
                        shared_shingles[row], doc_magnitudes[frequency_order]
                    )
        linked_to = self.ids[roots[self.original]]
        return pa.table(
            [self.ids, self.sizes, linked_to, keys, shared_shingles],
            schema=MEMBERS_SCHEMA,
        )

    def _union(self, group: np.ndarray) -> np.ndarray:
        sets = [self.sets[row] for row in group]
        return sets[0] if len(sets) == 1 else distinct(np.concatenate(sets))


def _median_frequency_min_hash(shingles: np.ndarray, magnitudes: np.ndarray) -> int:
    """Return the MinHash of shingles near the median frequency, which edits rarely introduce."""
    median = int(magnitudes[len(magnitudes) // 2])
    return int(shingles[(magnitudes >= median - 1) & (magnitudes <= median + 1)].min())
