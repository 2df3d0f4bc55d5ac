"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The matrix and its upper bound follow Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity
Search" (2021). A token is the 64-bit fingerprint of a shingle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.llm.batches import (
    to_numpy_arrays,
    map_groups,
    map_chunks,
    pack_lists,
    find_run_offsets,
    sum_runs,
    take_rows,
)
from docmart.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    annotate_documents,
    hint_shuffle_hash,
    select_keyed_texts,
)
from docmart.llm.words import TokenizedTexts, pack_bytes, mix64, build_ngrams
from docmart.llm.workspace import Workspace
from docmart.operators.graphs import connected_components
from docmart.operators.lookups import join_lookup, shuffled

# Number of smallest tokens in a set's sketch. One of them determines the set's group.
_SKETCH_SIZE = 9
# Approximate limit on the total token count of a group's members. Larger groups are split.
_MAX_GROUP_TOKENS = 250_000
# Approximate number of sets in a split family that are compared with all of its partitions.
_NUM_PIVOTS = 16
# If ``is_connected`` is true, all members are transitively linked to the set whose key is ``clan``.
_GROUP_SCHEMA = (
    "group long, clan binary, is_connected boolean, "
    "members array<binary>, copies array<long>, union array<long>, bits binary"
)


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    threshold: Fraction

    def spare(self, size: int | Column) -> float | Column:
        """Return how many of a set's ``size`` tokens a similar set may lack, before flooring."""
        max_distance = 1 - self.threshold
        return size * max_distance.numerator / max_distance.denominator

    def reached(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= total * self.threshold.numerator


class _Group(NamedTuple):
    """A group of similar sets: their keys, copy counts, token union and bitsets over that union."""

    members: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(
        cls, members: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]
    ) -> "_Group":
        tokens = np.sort(np.concatenate(sets))
        union = tokens[find_run_offsets(tokens)[:-1]]
        return cls(
            members, copies, union, np.array([_to_bitset(s, union) for s in sets])
        )

    def columns(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's bits at the given union indices, packed into 64-bit words."""
        selected = self.bits[:, tokens >> 3] & (128 >> (tokens & 7)).astype(np.uint8)
        words = np.zeros((len(selected), (len(tokens) + 63) // 64 * 8), np.uint8)
        words[:, : (len(tokens) + 7) // 8] = np.packbits(selected, axis=1)
        return words.view(np.uint64)


def link_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 512,
    count_links: bool = False,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. No step introduces false negatives:

    1. Deduplicate identical sets, and prune those with too many exclusive tokens to match another.
    2. Partition the rest into groups of up to about ``group_size`` similar sets. Each group stores
       its token union; the unions are the rows of the token-group matrix.
    3. Probe the matrix with each set's rarest tokens to find its candidate groups.
    4. Use a set's overlap with a candidate group's union as an upper bound on its similarity to
       every member, and compare it with the members only if that bound reaches the threshold.
       Each task emits only the links needed to preserve connectivity.

    A large family of near-duplicates produces many groups. Groups connected to the same pivot are
    already in one component and are never compared, so such a family takes linear time.
    ``count_links`` disables this optimization to add ``n_links``, the number of other documents
    directly linked to each document, including exact duplicates.

    Returns ``docs`` with ``n_shingles`` and ``component_id``, the smallest id in the document's
    connected component. Null texts, texts without words and rows without an id are never linked.
    See ``docmart.llm.corpus`` for how duplicate rows and other columns are handled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = _Similarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as work:
        schema = f"{DOCUMENT_KEY_SCHEMA}, n_shingles long, owner long, set_key binary"
        profiles = work.save(
            map_chunks(texts, partial(_fingerprint_sets, similarity), schema).distinct()
        )
        linkable = profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        sets = work.save(_deduplicate_sets(linkable))
        candidates = work.save(_filter_candidate_sets(texts, sets, similarity))
        token_sets = work.save(_with_tokens(candidates, texts, similarity))
        families = work.save(_assign_families(token_sets))
        partitions = _partition_sets(
            token_sets, families, group_size, pivots=not count_links
        )
        pack_fn = partial(_pack_groups, similarity)
        groups = work.save(
            map_groups(partitions, "part", pack_fn, _GROUP_SCHEMA, group_size)
        )
        links = work.save(
            _find_links(groups, _group_pairs(groups, similarity, work), similarity)
        )
        set_components = shuffled(_assign_components(sets, links, count_links))
        doc_components = join_lookup(linkable, set_components, ["set_key"]).unionByName(
            profiles.filter("doc_id IS NULL OR n_shingles = 0"),
            allowMissingColumns=True,
        )
        results = work.keep(doc_components.drop("owner", "set_key"))
    return annotate_documents(
        docs,
        results,
        n_shingles=F.col("n_shingles"),
        component_id=F.coalesce("component_id", F.col("doc_id").cast("long")),
        **({"n_links": F.coalesce("n_links", F.lit(0))} if count_links else {}),
    )


def _build_token_sets(
    similarity: _Similarity, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens as a flat array with per-text offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    ngram_size = similarity.shingle_words
    rows, _, tokens = build_ngrams(
        words.hashes(), words.bounds, ngram_size, short_texts=True
    )
    row_range = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(rows, row_range).tolist()):
        tokens[start:end].sort()
    distinct_indices = find_run_offsets(rows, tokens)[:-1]
    return tokens[distinct_indices], np.searchsorted(rows[distinct_indices], row_range)


def _fingerprint_sets(
    similarity: _Similarity, portion: pa.RecordBatch
) -> dict[str, object]:
    """Compute each set's size and 128-bit fingerprint, whose first 64 bits are its ``owner``."""
    tokens, offsets = _build_token_sets(similarity, portion["text"])
    halves = np.column_stack(
        [sum_runs(tokens, offsets), sum_runs(mix64(tokens), offsets)]
    )
    keys = pack_bytes(halves.view(np.uint8).ravel(), 16 * np.arange(len(offsets)))
    profile = {"n_shingles": np.diff(offsets), "owner": halves[:, 0], "set_key": keys}
    return {name: portion[name] for name in DOCUMENT_KEY} | profile


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its number of ``copies`` and its first document."""
    return (
        profiles.groupBy("set_key", "owner", "n_shingles")
        .agg(
            F.count("*").alias("copies"), F.min(F.struct(*DOCUMENT_KEY)).alias("first")
        )
        .select("set_key", "owner", "n_shingles", "copies", "first.*")
    )


def _filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Keep the sets that have few enough exclusive tokens to be similar to another set.

    Exclusive tokens occur in no other set. Counting them in a sample of the token space gives a
    lower bound, which is enough to prune most sets.
    """
    sample_fraction = 2.5 * float(1 - similarity.threshold) + 0.01

    def sample_tokens(portion: pa.RecordBatch) -> dict[str, np.ndarray]:
        tokens, offsets = _build_token_sets(similarity, portion["text"])
        owners = np.repeat(sum_runs(tokens, offsets), np.diff(offsets))
        is_sampled = (tokens & 0xFF) < sample_fraction * 256
        return {"token": tokens[is_sampled], "owner": owners[is_sampled]}

    exclusive_counts = (
        map_chunks(texts, sample_tokens, "token long, owner long")
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .count()
    )
    return (
        sets.join(shuffled(exclusive_counts), "owner", "left")
        .filter(F.coalesce("count", F.lit(0)) <= similarity.spare(F.col("n_shingles")))
        .select(*DOCUMENT_KEY, "set_key", "copies")
    )


def _with_tokens(
    sets: DataFrame, texts: DataFrame, similarity: _Similarity
) -> DataFrame:
    def tokenize(portion: pa.RecordBatch) -> dict[str, object]:
        tokens = {"tokens": pack_lists(*_build_token_sets(similarity, portion["text"]))}
        return {
            name: portion[name] for name in ("set_key", "copies", "doc_id")
        } | tokens

    schema = "set_key binary, copies long, doc_id long, tokens array<long>"
    return map_chunks(
        texts.join(hint_shuffle_hash(sets), DOCUMENT_KEY).distinct(), tokenize, schema
    )


def _assign_families(sets: DataFrame) -> DataFrame:
    """Return each set's ``traits`` and ``family``, a MinHash value shared by its near-duplicates.

    Only typical tokens are used: those whose frequency is close to the median of the set's sketch.
    This excludes rare tokens from edits, which would separate near-duplicates, and frequent tokens
    from boilerplate, which would group unrelated sets. A set that lacks its family's smallest token
    inherits it from the sets that share its own smallest typical token.
    """
    traits = F.expr(
        "struct(-copies AS rarity, doc_id, set_key, size(tokens) AS size) AS traits"
    )
    sketches = sets.select(
        traits, F.explode(F.slice("tokens", 1, _SKETCH_SIZE)).alias("token")
    )
    median = F.get(F.sort_array("sketch.count"), (F.size("sketch") / 2).cast("int"))
    typical = F.filter(
        "sketch", lambda t: (t["count"] * 2 > median) & (t["count"] < median * 2)
    )
    filtered = (
        join_lookup(sketches, shuffled(sketches.groupBy("token").count()), ["token"])
        .groupBy("traits")
        .agg(F.collect_list(F.struct("token", "count")).alias("sketch"))
        .select("traits", typical["token"].alias("typical"))
    )
    candidates = filtered.selectExpr(
        "array_min(typical) AS family", "explode(typical) AS token"
    )
    family_by_token = candidates.groupBy("token").agg(F.min("family").alias("family"))
    min_tokens = filtered.selectExpr("traits", "array_min(typical) AS token")
    return join_lookup(min_tokens, shuffled(family_by_token), ["token"]).drop("token")


def _partition_sets(
    sets: DataFrame, families: DataFrame, group_size: int, pivots: bool
) -> DataFrame:
    """Add the partition key ``part``: one per family, with oversized families split by hash.

    With ``pivots``, a split family's likely original and a sample of its other sets are replicated
    to all of its other partitions, where they are flagged ``is_guest``.
    """
    load_factor = F.greatest(
        F.count("*") / group_size, F.sum("traits.size") / _MAX_GROUP_TOKENS
    )
    splits = families.groupBy("family").agg(
        F.ceil(load_factor).alias("parts"),
        F.expr(f"ceil(count(*) / {_NUM_PIVOTS}) AS sets_per_pivot"),
        F.min("traits").alias("original"),
    )
    is_pivot_candidate = F.expr(
        "traits = original OR pmod(xxhash64(traits), sets_per_pivot) = 0"
    )
    salted = join_lookup(families, shuffled(splits), ["family"]).withColumns(
        {
            "home": F.pmod(F.xxhash64("traits.set_key"), "parts"),
            "is_pivot": F.lit(pivots) & (F.col("parts") > 1) & is_pivot_candidate,
        }
    )
    replicated = salted.selectExpr(
        "*", "explode(if(is_pivot, sequence(0, parts - 1), array(home))) no"
    )
    part_exprs = ["xxhash64(family, no) AS part", "is_pivot", "no <> home AS is_guest"]
    return sets.join(
        shuffled(replicated.selectExpr("traits.set_key", *part_exprs)), "set_key"
    )


def _pack_groups(similarity: _Similarity, portion: pa.RecordBatch) -> dict[str, object]:
    """Pack each partition into one group per component with a pivot, plus one for the rest."""
    pivots_first = [
        ("part", "ascending"),
        ("is_pivot", "descending"),
        ("set_key", "ascending"),
    ]
    portion = portion.sort_by(pivots_first)
    part_ids, keys, copies, is_pivot, is_replica = (
        portion[name].to_numpy(zero_copy_only=False)
        for name in ("part", "set_key", "copies", "is_pivot", "is_guest")
    )
    sets = to_numpy_arrays(portion["tokens"])
    records = []

    def build_group(rows: np.ndarray) -> _Group:
        return _Group.of(keys[rows], copies[rows], [sets[row] for row in rows])

    for start, end in pairwise(find_run_offsets(part_ids).tolist()):
        rows, pivot_by_row = np.arange(start, end), np.full(end - start, -1)
        if is_pivot[start]:
            all_sets = build_group(rows)
            roots = rows[
                _label_bipartite_components(
                    _build_adjacency_matrix(all_sets, all_sets, similarity)
                )[0]
            ]
            pivot_by_row = np.where(is_pivot[roots], roots, -1)
        is_primary = ~is_replica[rows]
        for i, pivot in enumerate(sorted(set(pivot_by_row[is_primary].tolist()))):
            group = build_group(rows[is_primary & (pivot_by_row == pivot)])
            cluster_key = keys[pivot] if pivot >= 0 else group.members[0]
            records.append(
                (
                    part_ids[start] ^ i,
                    cluster_key,
                    pivot >= 0,
                    *group[:3],
                    group.bits.tobytes(),
                )
            )
    names = ("group", "clan", "is_connected", *_Group._fields)
    return {name: [record[i] for record in records] for i, name in enumerate(names)}


def _to_bitset(tokens: np.ndarray, union: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(union), bool)
    mask[np.searchsorted(union, tokens)] = True
    return np.packbits(mask)


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _unpack_groups(portion: pa.RecordBatch, prefix: str = "") -> list[_Group]:
    arrays = (
        to_numpy_arrays(portion[prefix + name])
        for name in ("members", "copies", "union")
    )
    return [
        _Group(
            members,
            copies,
            union,
            np.frombuffer(bits, np.uint8).reshape(len(members), -1),
        )
        for members, copies, union, bits in zip(
            *arrays, portion[prefix + "bits"].to_pylist()
        )
    ]


def _group_pairs(
    groups: DataFrame, similarity: _Similarity, work: Workspace
) -> DataFrame:
    """Return candidate (``group``, ``other_group``) pairs whose ``clan`` values differ.

    Uses prefix filtering: with tokens ordered by the number of groups that contain them, the
    prefixes of two similar sets must overlap. A set's prefix length is one more than the number of
    its tokens that a similar set may lack.
    """
    matrix = groups.select("group", F.posexplode("union").alias("place", "token"))
    shared_tokens = matrix.groupBy("token").count().filter("count > 1")
    shared_indices = (
        join_lookup(matrix, shuffled(shared_tokens), ["token"], "inner")
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token", "place"))).alias(
                "shared"
            )
        )
        .select("group", F.col("shared.place").alias("shared"))
    )
    probe_fn = partial(_generate_probe_tokens, similarity)
    schema = "group long, clan binary, token long"
    indexed_groups = groups.join(shuffled(shared_indices), "group")
    probes = work.save(map_chunks(indexed_groups, probe_fn, schema, by="union"))
    other_probes = probes.toDF("other_group", "other_clan", "token")
    return (
        probes.join(shuffled(other_probes.drop("other_group").distinct()), "token")
        .filter("clan < other_clan")
        .join(shuffled(other_probes), ["token", "other_clan"])
        .select("group", "other_group")
        .distinct()
    )


def _generate_probe_tokens(
    similarity: _Similarity, portion: pa.RecordBatch
) -> dict[str, object]:
    probes = []
    for group, shared_indices in zip(
        _unpack_groups(portion), to_numpy_arrays(portion["shared"])
    ):
        is_probe = np.zeros(len(group.union), bool)
        for bits, size in zip(group.bits, _popcount(group.bits).tolist()):
            indices = shared_indices[np.unpackbits(bits)[shared_indices] == 1]
            n_unshared = size - len(indices)
            is_probe[
                indices[: max(0, math.floor(similarity.spare(size)) + 1 - n_unshared)]
            ] = True
        probes.append(group.union[is_probe])
    rows = np.repeat(np.arange(len(probes)), [len(tokens) for tokens in probes])
    return take_rows(portion, ["group", "clan"], rows) | {
        "token": np.concatenate(probes)
    }


def _find_links(
    groups: DataFrame, pairs: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return each linked set's link count and one set it is connected to, per pair of groups."""
    self_pairs = groups.filter("size(members) > 1 AND NOT is_connected").select(
        "group", "group"
    )
    other_groups = groups.toDF(*(f"other_{name}" for name in groups.columns))
    all_pairs = pairs.union(self_pairs)
    tiles = all_pairs.join(shuffled(groups), "group").join(
        shuffled(other_groups), "other_group"
    )
    link_fn = partial(_find_tile_links, similarity)
    schema = "set_key binary, connected_to binary, n_links long"
    links = map_chunks(
        tiles.repartition("group", "other_group"), link_fn, schema, by="union"
    )
    return links.union(
        groups.filter("is_connected").selectExpr("explode(members)", "clan", "NULL")
    )


def _find_tile_links(
    similarity: _Similarity, portion: pa.RecordBatch
) -> dict[str, list]:
    links = {"set_key": [], "connected_to": [], "n_links": []}
    for queries, group in zip(
        _unpack_groups(portion), _unpack_groups(portion, "other_")
    ):
        adjacency = _build_adjacency_matrix(queries, group, similarity)
        query_roots, member_roots = _label_bipartite_components(adjacency)
        if queries.members[0] == group.members[0]:
            sides = [(group, member_roots, group.copies @ adjacency - group.copies)]
        else:
            sides = [
                (queries, query_roots, adjacency @ group.copies),
                (group, member_roots, queries.copies @ adjacency),
            ]
        for side, roots, counts in sides:
            links["set_key"] += side.members[counts > 0].tolist()
            links["connected_to"] += queries.members[roots[counts > 0]].tolist()
            links["n_links"] += counts[counts > 0].tolist()
    return links


def _build_adjacency_matrix(
    queries: _Group, group: _Group, similarity: _Similarity
) -> np.ndarray:
    """Return a boolean matrix marking which queries are similar to which members of ``group``."""
    _, query_idx, member_idx = np.intersect1d(
        queries.union, group.union, True, return_indices=True
    )
    query_bits = queries.columns(query_idx)
    sizes = _popcount(queries.bits)
    candidates = np.flatnonzero(similarity.reached(_popcount(query_bits), sizes))
    adjacency = np.zeros((len(sizes), len(group.members)), bool)
    if len(candidates):
        member_bits = group.columns(member_idx)
        member_sizes = _popcount(group.bits)
        for query in candidates:
            overlaps = _popcount(member_bits & query_bits[query])
            adjacency[query] = similarity.reached(
                overlaps, sizes[query] + member_sizes - overlaps
            )
    return adjacency


def _label_bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite graph with the lowest row index in its component."""
    row_labels = np.arange(len(adjacency))
    sentinel = len(adjacency)
    while True:
        col_labels = np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, sentinel).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return row_labels, col_labels
        row_labels = new_labels[new_labels]


def _assign_components(
    sets: DataFrame, links: DataFrame, count_links: bool
) -> DataFrame:
    """Return ``component_id`` for each ``set_key``, plus ``n_links`` if ``count_links`` is set."""
    components = connected_components(links.select("set_key", "connected_to"))
    labeled = sets.join(
        shuffled(components.toDF("set_key", "component")), "set_key", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "set_key"))
    component_ids = labeled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    set_components = join_lookup(labeled, shuffled(component_ids), ["component"])
    if not count_links:
        return set_components.select("set_key", "component_id")
    link_counts = links.groupBy("set_key").agg(F.sum("n_links").alias("to_others"))
    return set_components.join(shuffled(link_counts), "set_key", "left").selectExpr(
        "set_key", "component_id", "coalesce(to_others, 0) + copies - 1 AS n_links"
    )
