"""N-gram Jaccard join with adaptive prefixes: groups of near-duplicate documents.

Two documents link when their sets of word shingles have a Jaccard similarity of
0.75 or more. Sets that similar share a token among the first quarter of each,
in any fixed order of tokens, so only documents that share such a prefix token
are candidates. Two things keep candidates few:

* Tokens shared by many documents would make everyone a candidate. A document
  whose prefix holds some of them has its prefix lengthened by as many tokens and
  must then share more tokens than it has costly ones, so one of its other
  tokens must match. That is the same as putting costly tokens last in the order.
* From the sizes of two documents and of their prefixes follows how many prefix
  tokens they share at least; pairs with fewer are dropped before verification.

Large groups of near copies are never expanded into pairs. Documents with the
same smallest token form a cluster, and candidates are pairs of clusters: each
document of the smaller one is compared with all members of the larger one at once
through an inverted index. Only links that connect something new leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwin.llm.bit_tables import id_filter, probably_among
from trailwin.llm.graphs import connected_components
from trailwin.llm.memory import release_memory
from trailwin.llm.shingles import shingle_sets
from trailwin.llm.text_bytes import mixed
from trailwin.operators.joins import broadcast_if_small, row_count_at_most
from trailwin.sources.tables import ensure_checkpoint_dir

#: A token counts as costly from this many different documents on.
COSTLY_DOCUMENTS = 24
#: ... if that many of them stand in one batch of rows.
COSTLY_IN_BATCH = 3
#: Costly tokens that are put last, the commonest first; further ones stay in their place.
COSTLY_TOKENS = 500_000
#: Members of a cluster that are indexed together; larger clusters are split.
CLUSTER_MEMBERS = 2_000
#: Rows of ids that are broadcast (about 10 MB in memory); longer tables are joined by a shuffle.
BROADCAST_ROWS = 100_000
#: Candidates that a task expands at a time (about 100 bytes each, and as one batch they go on to Spark).
EXPANDED_AT_ONCE = 1 << 17


def _remaining(n: np.ndarray) -> np.ndarray:
    """Tokens of a set of ``n`` that stand after its prefix."""
    return (3 * n + 3) // 4 - 1


def _shared_tokens(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Prefix tokens that linked sets of sizes ``a`` and ``b`` share at least."""
    return -(-3 * (a + b) // 7) - np.maximum(_remaining(a), _remaining(b))


def _digest(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share, as two signed numbers."""
    sums = np.array([mixed(tokens).sum(dtype=np.uint64), mixed(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)])
    return tuple(sums.view(np.int64).tolist())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and digest; per token that is frequent in the batch its number of different sets."""
    for batch in batches:
        sizes, digests, different = [], [], {}
        for tokens in shingle_sets(batch.column(1)):
            digest = _digest(tokens)
            sizes.append(len(tokens))
            digests.append(digest)
            different.setdefault(digest, tokens)
        tokens, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *different.values()]), return_counts=True)
        often = counts >= COSTLY_IN_BATCH
        first, second = np.array(digests, dtype=np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([batch.column(0).cast(pa.int64()), pa.nulls(int(often.sum()), pa.int64())]),
                pa.array(np.concatenate([np.array(sizes, dtype=np.int64), -counts[often]])),
                pa.array(np.concatenate([first, tokens[often].view(np.int64)])),
                pa.array(np.concatenate([second, np.zeros(int(often.sum()), np.int64)])),
            ],
            ["id", "n", "key", "key2"],
        )


def _prefixes(tokens: np.ndarray, costly: np.ndarray) -> np.ndarray:
    """The prefix of a sorted set, with costly tokens put last."""
    length = len(tokens) - int(_remaining(np.int64(len(tokens))))
    if costly.any():
        tokens = np.concatenate([tokens[~costly], tokens[costly]])
    return tokens[:length]


def _candidates(tokens: np.ndarray, sizes: np.ndarray, clusters: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For clusters whose members share a token: (lower cluster, higher cluster, shared tokens that a link needs).

    Each pair of clusters occurs once for a token, however many members have it.
    """
    order = np.lexsort((clusters, tokens))
    tokens, sizes, clusters = tokens[order], sizes[order], clusters[order]
    if not len(tokens):
        return
    new_token = np.append(True, tokens[1:] != tokens[:-1])
    starts = np.flatnonzero(new_token | np.append(True, clusters[1:] != clusters[:-1]))
    least, most = (f.reduceat(sizes, starts).astype(np.int64) for f in (np.minimum, np.maximum))
    clusters, token = clusters[starts], np.cumsum(new_token[starts])
    later = np.searchsorted(token, token, side="right") - 1 - np.arange(len(token))
    rows = np.flatnonzero(later)
    sums = np.cumsum(later[rows])
    at = 0
    while at < len(rows):
        end = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + EXPANDED_AT_ONCE)))
        some = rows[at:end]
        one = np.repeat(some, later[some])
        other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(later[some]) - later[some], later[some])
        fits = (4 * most[other] >= 3 * least[one]) & (4 * most[one] >= 3 * least[other])
        one, other = one[fits], other[fits]
        # The fewer shared tokens are needed, the further the two sizes are apart.
        need = np.minimum(_shared_tokens(most[one], least[other]), _shared_tokens(least[one], most[other]))
        yield clusters[one], clusters[other], np.maximum(need - 1, 1)
        at = end


class _Index:
    """Inverted index of the sets of some documents, with the groups that links have formed so far."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]) -> None:
        self.ids, self.sets = ids, sets
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owners = tokens[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.parent = list(range(len(sets)))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def linked(self, tokens: np.ndarray) -> np.ndarray:
        """Positions of the documents with a similarity of 0.75 or more."""
        first, last = np.searchsorted(self.tokens, tokens, "left"), np.searchsorted(self.tokens, tokens, "right")
        counts = last - first
        places = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(7 * shared >= 3 * (self.sizes + len(tokens)))

    def new_links(self, of: int | None, tokens: np.ndarray) -> list[int]:
        """Ids of linked documents, one for each group that the document was not yet linked with."""
        found, groups = [], set() if of is None else {self.root(of)}
        for i in self.linked(tokens).tolist():
            root = self.root(i)
            if root not in groups:
                groups.add(root)
                found.append(self.ids[i])
        first, *others = groups or {0}
        for root in others:
            self.parent[root] = first
        return found


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the documents of a partition; those to be indexed come first."""
    ids, sets, index = [], [], None
    for batch in batches:
        links = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("asks", "id", "tokens")), strict=True)
        for asks, i, data in rows:
            tokens = np.frombuffer(data, dtype=np.uint64)
            if not asks:
                ids.append(i)
                sets.append(tokens)
                continue
            index = index or _Index(ids, sets)
            links += [(i, j) for j in index.new_links(None, tokens)]
        yield _links(links)
    index = index or _Index(ids, sets)
    yield _links([(i, j) for k, i in enumerate(ids) for j in index.new_links(k, sets[k])])
    del ids, sets, index
    release_memory()


def _dealt(ids: pa.Array, home: np.ndarray, cluster: np.ndarray, need: np.ndarray) -> pa.RecordBatch:
    columns = [ids, pa.array(home.astype(np.int64)), pa.array(cluster.astype(np.int64)), pa.array(need.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["id", "home", "cluster", "need"])


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _from_the_smaller(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Let all members of the smaller cluster of each pair ask the larger one."""
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    turned = F.col("home_n") > F.col("n")
    return (
        pairs.join(sizes.withColumnsRenamed({"cluster": "home", "n": "home_n"}), "home").join(sizes, "cluster")
        .select(F.when(turned, F.col("cluster")).otherwise(F.col("home")).alias("from"), F.when(turned, F.col("home")).otherwise(F.col("cluster")).alias("to"))
        .join(members.withColumnRenamed("cluster", "from"), "from").select("id", F.col("to").alias("cluster"))
    )


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near duplicates: the id, ``n_shingles`` and ``component_id``, one row per input row.

    The component is the smallest id that links lead to. A text without words
    links with nothing. Rows that share an id count as one document, linked
    wherever one of them is; a row without an id is in no group (NULL). Ids must
    be whole numbers. Other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(_summaries, "id long, n long, key long, key2 long").checkpoint()
    sets = found.where("n >= 0")
    firsts = sets.where("n > 0").groupBy("key", "key2").agg(F.min("id").alias("first")).where("first is not null").checkpoint()
    costly = (
        found.where("n < 0").groupBy("key").agg(F.sum(-F.col("n")).alias("n")).where(F.col("n") >= COSTLY_DOCUMENTS)
        .orderBy(F.desc("n"), "key").limit(COSTLY_TOKENS).select("key").toArrow()
    )
    last = spark.sparkContext.broadcast(np.sort(costly.column(0).to_numpy().astype(np.int64).view(np.uint64)))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The prefix tokens of a batch with their documents, dealt into buckets by token."""
        marks = np.zeros(1 << 22, dtype=bool)
        marks[last.value & np.uint64(len(marks) - 1)] = True
        for batch in map(among, batches):
            tokens, clusters, sizes = [np.zeros(0, np.uint64)], [], []
            for whole in shingle_sets(batch.column(1)):
                maybe = marks[whole & np.uint64(len(marks) - 1)]
                maybe[maybe] = np.isin(whole[maybe], last.value, assume_unique=True) if maybe.any() else False
                # A mark made from the smallest token goes with the prefix: where it arrives, the cluster's members meet.
                mark = mixed(whole[:1])
                tokens.append(np.concatenate([mark, _prefixes(whole, maybe)]) if len(whole) else whole)
                clusters.append(int(mark[0]) >> 32 if len(whole) else 0)
                sizes.append(len(whole))
            lengths = [len(t) for t in tokens[1:]]
            token = np.concatenate(tokens)
            bucket = (token % np.uint64(parts)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            token, bucket = token[order], bucket[order]
            columns = [
                token,
                np.repeat(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), lengths)[order],
                np.repeat(np.array(sizes, dtype=np.int32), lengths)[order],
                np.repeat(np.array(clusters, dtype=np.uint32), lengths)[order],
            ]
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
            ends = np.append(starts[1:], len(bucket))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[starts]), *[pa.array([c[a:b].tobytes() for a, b in zip(starts, ends, strict=False)], pa.binary()) for c in columns]],
                ["bucket", "token", "id", "n", "cluster"],
            )
        release_memory()

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members of clusters (``need`` is 0) and pairs of clusters (without an id), from all documents with the same tokens."""
        kinds = {"token": np.uint64, "id": np.int64, "n": np.int32, "cluster": np.uint32}
        joined: dict[str, list] = {c: [] for c in kinds}
        for batch in batches:
            for c in kinds:
                joined[c] += batch.column(c).to_pylist()
        token, ids, n, cluster = (np.frombuffer(b"".join(joined.pop(c)), dtype=kind) for c, kind in kinds.items())
        own = (token >> np.uint64(32)).astype(np.uint32) == cluster
        yield _dealt(pa.array(ids[own]), cluster[own], cluster[own], np.zeros(int(own.sum())))
        for home, other, need in _candidates(token, n, cluster):
            yield _dealt(pa.nulls(len(home), pa.int64()), home, other, need)
        release_memory()

    # One document of each set of equal ones is compared. A few copies that come along
    # only add candidates: they are no members, so they neither ask nor are indexed.
    rows, different = rows.where("id is not null"), firsts.select(F.col("first").alias("id"))
    among = id_filter(different)
    dealt = (
        rows.mapInArrow(prefixes, "bucket int, token binary, id binary, n binary, cluster binary")
        .repartition(parts, "bucket").mapInArrow(shared, "id long, home long, cluster long, need int")
        .groupBy("id", "home", "cluster").agg(F.min("need").alias("need"), F.count(F.lit(1)).alias("n"))
        .where("n >= need").select("id", "home", "cluster").checkpoint()
    )

    # Where each document is indexed, and where it asks for similar ones.
    members = dealt.where("id is not null").select("id", "cluster").join(different, "id", "left_semi").checkpoint()
    asking = _from_the_smaller(dealt.where("id is null").select("home", "cluster"), members)
    sizes = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / CLUSTER_MEMBERS).cast("int").alias("chunks"), F.count(F.lit(1)).alias("n"))
    asked = asking.select("cluster").distinct().withColumn("asked", F.lit(True))
    sizes = sizes.join(asked, "cluster", "left").where("n > 1 OR asked")
    own = F.pmod(F.xxhash64("id"), "chunks").cast("int")
    members = members.join(sizes, "cluster").withColumn("own", own)
    places = (
        members.select("id", "cluster", F.col("own").alias("chunk"), F.lit(False).alias("asks"))
        .unionByName(
            members.where("own < chunks - 1")
            .select("id", "cluster", F.explode(F.sequence(F.col("own") + 1, F.col("chunks") - 1)).alias("chunk"), F.lit(True).alias("asks"))
        )
        .unionByName(asking.join(sizes, "cluster").select("id", "cluster", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(True).alias("asks")))
        .groupBy("id").agg(F.collect_list(F.struct(F.xxhash64("cluster", "chunk").alias("place"), "asks")).alias("places")).checkpoint()
    )

    def token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("places"), tokens], ["id", "places", "tokens"])

    # A broadcast join drops the other texts by itself; before a shuffle they are left out.
    few = row_count_at_most(places, BROADCAST_ROWS)
    compared = rows.join(F.broadcast(places), "id") if few else probably_among(rows, places).join(places, "id")
    links = (
        compared.select("id", "text", "places")
        .mapInArrow(token_sets, "id long, places array<struct<place: long, asks: boolean>>, tokens binary")
        .select("id", "tokens", F.inline("places"))
        .repartition(parts, "place").sortWithinPartitions("asks").select("asks", "id", "tokens")
        .mapInArrow(_verified, "a long, b long")
    )
    groups = connected_components(links)
    known = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        "key", "key2", F.coalesce("component", "first").alias("component")
    )
    # Rows that share an id are one document.
    return (
        sets.join(known, ["key", "key2"], "left")
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    )


def one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, with all columns.

    Of rows that share an id one stays; rows without an id all stay.
    """
    groups = near_duplicates(documents, id_column, text_column).where(F.col(id_column).isNotNull()).checkpoint()
    copies = groups.where(F.col("component_id") != F.col(id_column)).select(id_column).distinct().checkpoint()
    kept = documents.join(broadcast_if_small(copies, BROADCAST_ROWS), id_column, "left_anti")
    repeated = groups.groupBy(id_column).count().where("count > 1").select(id_column).checkpoint()
    if not repeated.isEmpty():
        once, several = (kept.join(repeated, id_column, how) for how in ("left_anti", "left_semi"))
        kept = once.unionByName(several.dropDuplicates([id_column]))
    return kept.select(documents.columns)
