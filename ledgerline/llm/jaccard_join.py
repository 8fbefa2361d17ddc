"""Similarity join of documents on word shingles, with prefix filters under several token orders.

Two sets that are similar enough must share one of the first tokens of any
fixed order of all tokens. Every order here starts with the rarest tokens, by a
count of all documents, and breaks ties by a hash of its own. A pair has to pass
the filter of each order before its sets are compared, so chance meetings in
one order rarely survive.

The work stays in proportion to the data although groups of copies may be huge:

* Documents with equal sets are one node.
* In a large group that shares a token, all are first compared with one member
  only. What is then linked belongs together and needs no more comparing.
* Large groups with common members form a family. Members that are still apart
  are compared in blocks by short signatures of their sets, which rule out most
  pairs without a doubt. First only the likeliest partner of each member is
  verified, again and again while that links any; the other pairs come last.

The result is exact: it has the classes that comparing all pairs gives.

Defined results for odd rows: NULL texts and texts without words have an empty
set and are linked with nothing; repeated rows are in one class; extra columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.marks import is_marked, mark_keys
from ledgerline.llm.shingles import mix, shingle_sets
from ledgerline.operators.graph import connected_components, linked_components
from ledgerline.operators.reuse import shared

#: Counters for token frequencies, at least; there are more where each would count over ``COUNTED`` tokens.
COUNTERS = 1 << 20
COUNTED = 512
#: Counters that are added up together.
SLICE = 1 << 14
#: Members of a token's group that are all paired with each other; larger groups start with one member.
SMALL_GROUP = 32
BLOCK_ROWS = 4_096
#: Parts of the shortest signatures; a power of two.
SIGNATURE_BYTES = 256


def _set_key(tokens: np.ndarray) -> int:
    """A number that stands for the whole set."""
    with np.errstate(over="ignore"):
        both = mix(np.asarray([tokens.sum(dtype=np.uint64)])) + np.bitwise_xor.reduce(tokens)
        return int(mix(both).astype(np.int64)[0])


def _signature(tokens: np.ndarray) -> bytes:
    """One byte per part of all tokens. Each part that differs holds a token that only one of two sets has.

    Large sets have more parts, one for two to four tokens: were there fewer, all would differ between sets that are
    nearly similar enough as well as between unrelated ones.
    """
    parts = max(SIGNATURE_BYTES, 1 << max(0, len(tokens).bit_length() - 2))
    part = (tokens & np.uint64(parts - 1)).astype(np.int64)
    sums = np.bincount(part, weights=(tokens >> np.uint64(40)) & np.uint64(255), minlength=parts)
    return (sums.astype(np.int64) & 255).astype(np.uint8).tobytes()


def _folded(signature: bytes, parts: int) -> np.ndarray:
    """The signature that the same set has with fewer ``parts``."""
    return np.frombuffer(signature, dtype=np.uint8).reshape(-1, parts).sum(axis=0, dtype=np.uint8)


def _parts_apart(x: bytes, y: bytes) -> int:
    """In how many parts two sets differ, by their signatures."""
    parts = min(len(x), len(y))
    return int((_folded(x, parts) != _folded(y, parts)).sum())


def _short_signatures(signatures: pd.Series) -> pd.Series:
    return signatures.map(lambda s: _folded(s, SIGNATURE_BYTES).tobytes())


def ends_of(pairs: DataFrame) -> DataFrame:
    """``key`` for each end of the pairs ``a, b``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("key"))


def _packed(tokens: np.ndarray) -> bytes:
    """Sorted tokens cut to 48 bits: how many begin with each byte, then the other five bytes of each."""
    first = np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256).astype("<u4")
    return first.tobytes() + (tokens >> np.uint64(24)).astype("<u4").tobytes() + (tokens >> np.uint64(16)).astype(np.uint8).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    """The numbers of 48 bits that ``_packed`` stored, still sorted."""
    n = (len(data) - 1024) // 5
    first = np.repeat(np.arange(256, dtype=np.uint64) << np.uint64(40), np.frombuffer(data, "<u4", 256))
    middle = np.frombuffer(data, "<u4", n, 1024).astype(np.uint64) << np.uint64(8)
    return first | middle | np.frombuffer(data, np.uint8, n, 1024 + 4 * n)


class JaccardJoin:
    """Classes of documents linked by ``100 * shared >= percent * united`` shingles of ``words`` words."""

    def __init__(self, docs: DataFrame, words: int = 5, percent: int = 80, orders: int = 2) -> None:
        self.rows, self.docs = docs, docs.select("doc_id", "text")
        self.words, self.percent, self.orders = words, percent, orders
        self.spark = docs.sparkSession

    def sets(self) -> DataFrame:
        """``doc_id, text_key, key, n, signature``: each document's set as one number, its size, and ``_signature``."""
        words = self.words

        def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(_set_key(s), len(s), _signature(s)) for s in shingle_sets(batch["text"], words)]
                rows = pd.DataFrame(found, columns=["key", "n", "signature"])
                yield rows.assign(
                    doc_id=batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None), text_key=batch["text_key"].to_numpy())

        return self.docs.withColumn("text_key", F.xxhash64("text")).mapInPandas(
            describe, "doc_id bigint, text_key bigint, key bigint, n bigint, signature binary")

    def frequencies(self, total: int) -> np.ndarray:
        """How often tokens occur, rounded down to a power of two; all ``total`` tokens share the counters."""
        words = self.words
        counters = max(COUNTERS, 1 << (total // COUNTED).bit_length())
        width = min(SLICE, counters)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros(counters, dtype=np.uint32)
            for batch in batches:
                tokens = np.concatenate([np.zeros(0, dtype=np.uint64), *shingle_sets(batch["text"], words)])
                np.add.at(counts, (tokens % np.uint64(counters)).astype(np.int64), np.uint32(1))
            parts = counts.astype("<u4").reshape(-1, width)
            yield pd.DataFrame({"slice": range(len(parts)), "counts": [p.tobytes() for p in parts]})

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(c, dtype="<u4").astype(np.int64) for c in rows["counts"])
            power = np.frexp(total.astype(np.float64))[1].astype(np.uint8)
            return pd.DataFrame({"slice": rows["slice"].iloc[:1], "powers": [power.tobytes()]})

        parts = self.docs.mapInPandas(count, "slice int, counts binary").groupBy("slice").applyInPandas(
            add, "slice int, powers binary").collect()
        powers = {r["slice"]: bytes(r["powers"]) for r in parts}
        return np.frombuffer(b"".join(powers.get(i, bytes(width)) for i in range(counters // width)), dtype=np.uint8)

    def prefixes(self, total: int) -> DataFrame:
        """``ord, token, key, n``: the first tokens of each set under each order."""
        words, percent, orders = self.words, self.percent, self.orders
        powers = self.spark.sparkContext.broadcast(self.frequencies(total))

        def first_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            common = powers.value
            seen: set[int] = set()
            for batch in batches:
                rows = []
                for tokens in shingle_sets(batch["text"], words):
                    key, n = _set_key(tokens), len(tokens)
                    if not n or key in seen:
                        continue
                    seen.add(key)
                    length = n + (-percent * n // 100) + 1
                    rank = common[(tokens % np.uint64(len(common))).astype(np.int64)].astype(np.uint64) << np.uint64(57)
                    for order in range(orders):
                        with np.errstate(over="ignore"):
                            place = rank | (mix(tokens + np.uint64(order + 1)) >> np.uint64(7))
                        rows.append((order, key, n, np.partition(place, length - 1)[:length] if length < n else place))
                if len(seen) > 1_000_000:
                    seen.clear()
                sizes = [len(r[3]) for r in rows]
                if rows:
                    yield pd.DataFrame({
                        "ord": np.repeat([r[0] for r in rows], sizes), "token": np.concatenate([r[3] for r in rows]).astype(np.int64),
                        "key": np.repeat([r[1] for r in rows], sizes), "n": np.repeat([r[2] for r in rows], sizes),
                    })

        return self.docs.mapInPandas(first_tokens, "ord int, token bigint, key bigint, n int")

    def candidates(self, total: int) -> DataFrame:
        """``ord, a, b`` for pairs that share a token, and ``ord, a, token`` (``b`` is NULL) for members of large groups."""
        percent = self.percent

        def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Rows come sorted by order, token and key. The last group of a batch goes on in the next one."""
            held = None
            for batch in batches:
                rows = batch if held is None else pd.concat([held, batch])
                token, order = rows["token"].to_numpy(), rows["ord"].to_numpy()
                last = int(np.flatnonzero((token != token[-1]) | (order != order[-1]))[-1] + 1) if (
                    (token[0] != token[-1]) | (order[0] != order[-1])) else 0
                held = rows.iloc[last:]
                if last:
                    yield pairs(rows.iloc[:last])
            if held is not None:
                yield pairs(held)

        def pairs(rows: pd.DataFrame) -> pd.DataFrame:
            order, token, key, n = (rows[c].to_numpy() for c in ("ord", "token", "key", "n"))
            new = np.concatenate(([True], (token[1:] != token[:-1]) | (order[1:] != order[:-1])))
            fresh = new | np.concatenate(([True], key[1:] != key[:-1]))
            order, token, key, n, new = (x[fresh] for x in (order, token, key, n, new))
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            size = np.bincount(start, minlength=len(new))[start]
            large = np.flatnonzero(size > SMALL_GROUP)
            found = [(large, start[large])]
            for apart in range(1, SMALL_GROUP):
                at = np.arange(apart, len(new))
                at = at[(start[at] <= at - apart) & (size[at] <= SMALL_GROUP)]
                if not len(at):
                    break
                found.append((at, at - apart))
            one, other = (np.concatenate(x) for x in zip(*found, strict=True))
            near = (100 * np.minimum(n[one], n[other]) >= percent * np.maximum(n[one], n[other])) & (one != other)
            one, other = one[near], other[near]
            met = pd.DataFrame({"ord": order[one], "a": np.minimum(key[one], key[other]),
                                "b": np.maximum(key[one], key[other])}).drop_duplicates()
            grouped = pd.DataFrame({"ord": order[large], "a": key[large], "token": token[large]})
            whole = {"b": "Int64", "token": "Int64"}  # a column with gaps would turn into inexact numbers
            return pd.concat([met.assign(token=pd.NA).astype(whole), grouped.assign(b=pd.NA).astype(whole)])[
                ["ord", "a", "b", "token"]]

        rows = self.prefixes(total).repartition("ord", "token").sortWithinPartitions("ord", "token", "key")
        return rows.mapInPandas(meet, "ord int, a bigint, b bigint, token bigint")

    def met_in_all_orders(self, found: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of ``candidates`` that share a token in every order.

        Pairs that only share large groups in the first order are left to the families.
        """
        pairs = found.filter("b IS NOT NULL").groupBy("a", "b").agg(F.collect_set("ord").alias("passed"))
        whole = pairs.filter(F.size("passed") == self.orders).select("a", "b")
        # in large groups not all are paired: there, both belonging to the group counts as well
        large = found.filter("b IS NULL AND ord > 0").groupBy("a").agg(F.collect_set(F.struct("ord", "token")).alias("of_a"))
        partly = pairs.filter((F.size("passed") < self.orders) & F.array_contains("passed", 0))
        partly = partly.join(large, "a").join(large.select(F.col("a").alias("b"), F.col("of_a").alias("of_b")), "b")
        common = F.array_intersect("of_a", "of_b")["ord"]
        return whole.union(partly.filter(F.size(F.array_union("passed", common)) == self.orders).select("a", "b"))

    def token_sets(self, keys: DataFrame, sets: DataFrame) -> DataFrame:
        """``key, tokens``: the full sets with one of ``keys``, and a few others that have the same mark.

        Of documents with equal sets only the first one sends its tokens.
        """
        words = self.words
        senders = sets.join(keys.distinct(), "key").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        wanted = self.spark.sparkContext.broadcast(
            mark_keys(senders.select(F.col("key").bitwiseXOR(F.coalesce("doc_id", F.lit(0))))))

        def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for doc_id, tokens in zip(batch["doc_id"].tolist(), shingle_sets(batch["text"], words), strict=True):
                    key = _set_key(tokens)
                    if is_marked(wanted.value, key ^ doc_id):
                        rows.append((key, _packed(tokens)))
                yield pd.DataFrame(rows, columns=["key", "tokens"])

        docs = self.docs.select(F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("doc_id"), "text")
        return docs.mapInPandas(full_sets, "key bigint, tokens binary").dropDuplicates(["key"])

    def not_ruled_out(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs ``a, b`` whose signatures leave it open whether their sets are similar enough."""
        percent = self.percent

        @F.pandas_udf("boolean")
        def maybe(n: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
            differ = np.asarray([_parts_apart(a, b) for a, b in zip(x, y, strict=True)], dtype=np.int64)
            return pd.Series(differ * (100 + percent) <= (100 - percent) * n.to_numpy())

        ends = sets.join(ends_of(pairs).distinct(), "key").dropDuplicates(["key"])
        left = ends.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("signature").alias("x"))
        right = ends.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("signature").alias("y"))
        met = pairs.join(left, "a").join(right, "b")
        return met.filter(maybe(F.col("n_a") + F.col("n_b"), "x", "y")).select("a", "b")

    def verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Those of the pairs ``a, b`` whose sets are similar enough."""
        percent = self.percent

        @F.pandas_udf("boolean")
        def similar(a: pd.Series, b: pd.Series) -> pd.Series:
            def near(x: bytes, y: bytes) -> bool:
                both = np.sort(np.concatenate([_unpacked(x), _unpacked(y)]))
                common = int((both[1:] == both[:-1]).sum())
                return 100 * common >= percent * (len(both) - common)

            return pd.Series([near(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

        left = sets.select(F.col("key").alias("a"), F.col("tokens").alias("x"))
        right = sets.select(F.col("key").alias("b"), F.col("tokens").alias("y"))
        return pairs.join(left, "a").join(right, "b").filter(similar("x", "y")).select("a", "b")

    def across(self, pairs: DataFrame, component: DataFrame) -> DataFrame:
        """The pairs ``a, b`` that are not in one component."""
        for end in ("a", "b"):
            placed = component.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
            pairs = pairs.join(placed, end, "left")
        return pairs.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")

    def still_apart(self, members: DataFrame, component: DataFrame, nearest: bool) -> DataFrame:
        """Pairs of one family that are not linked yet and may be similar; with ``nearest`` just the likeliest of each."""
        percent = self.percent
        placed = members.join(component.withColumnRenamed("node", "key"), "key", "left").withColumn(
            "component", F.coalesce("component", "key"))
        mixed = placed.groupBy("family").agg(
            F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
        spread = placed.join(mixed.filter("low != high").select("family", "size"), "family").withColumns({
            "own": F.pmod(F.xxhash64("key"), blocks).cast("int"), "other": F.explode(F.sequence(F.lit(0), blocks - 1)),
        }).withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})

        def compare(rows: pd.DataFrame) -> pd.DataFrame:
            key, part, n, own = (rows[c].to_numpy() for c in ("key", "component", "n", "own"))
            signs = np.frombuffer(b"".join(rows["signature"]), dtype=np.uint8).reshape(len(rows), -1)
            across = rows["x"].iloc[0] != rows["y"].iloc[0]
            most = pd.Series(part).mode().iloc[0]
            found = [np.zeros((0, 2), dtype=np.int64)]
            for i in np.flatnonzero(part != most):  # the largest component needs no look at itself
                other = (part != part[i]) & ((part == most) | (np.arange(len(part)) > i))
                other &= 100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])
                if across:
                    other &= own != own[i]
                at = np.flatnonzero(other)
                differ = (signs[at] != signs[i]).sum(axis=1)
                # tokens that only one of two similar sets has: at most (1 - t) / (1 + t) of both sizes together
                maybe = differ * (100 + percent) <= (100 - percent) * (n[at] + n[i])
                at, differ = at[maybe], differ[maybe]
                if nearest and len(at):
                    at = at[[np.argmin(differ)]]
                found.append(np.stack([np.minimum(key[at], key[i]), np.maximum(key[at], key[i])], axis=1))
            return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

        return spread.groupBy("family", "x", "y").applyInPandas(compare, "a bigint, b bigint").distinct()

    def linked_rows(self) -> DataFrame:
        """``doc_id, text_key, n, _class`` for each row; those linked over any number of links have the same class."""
        sets = shared(self.sets())
        found = shared(self.candidates(sets.agg(F.sum("n")).first()[0] or 0))
        pairs = shared(self.met_in_all_orders(found))
        pairs = shared(self.not_ruled_out(pairs, sets))
        # one partner of each set first: most other pairs are then linked already and need no comparing
        first = pairs.groupBy("b").agg(F.min("a").alias("a"))
        links = shared(self.verified(first, self.token_sets(ends_of(first), sets)))
        component = shared(linked_components(links, "a", "b"))
        rest = shared(self.across(pairs.join(first, ["a", "b"], "left_anti"), component))
        if not rest.isEmpty():
            links = links.union(shared(self.verified(rest, self.token_sets(ends_of(rest), sets))))
            component = shared(linked_components(links, "a", "b"))
        # families: large groups that have members in common
        large = found.filter("b IS NULL AND ord = 0").select(F.col("a").alias("key"), "token")
        if not large.isEmpty():
            families = connected_components(large, "key", "token").withColumnRenamed("component", "family")
            short = F.pandas_udf(_short_signatures, "binary")("signature").alias("signature")
            members = shared(families.join(sets.select("key", "n", short).dropDuplicates(["key"]), "key"))
            tokens = shared(self.token_sets(members.select("key"), sets))
            nearest = True
            while True:
                apart = shared(self.still_apart(members, component, nearest))
                more = shared(self.verified(self.not_ruled_out(apart, sets), tokens))
                if not more.isEmpty():
                    links = links.union(more)
                    component = shared(linked_components(links, "a", "b"))
                elif nearest:
                    nearest = False
                    continue
                if not nearest:
                    break
        nodes = sets.select("doc_id", "text_key", "key", "n").join(component.withColumnRenamed("node", "key"), "key", "left")
        node = F.when(F.col("n") > 0, F.coalesce("component", "key"))
        return nodes.select("doc_id", "text_key", "n", node.alias("_class"))

    def classes(self) -> DataFrame:
        """``doc_id, n_shingles, component_id``: the smallest document each one is linked with, over any number of links."""
        nodes = self.linked_rows()
        first = nodes.filter("n > 0").groupBy("_class").agg(F.min("doc_id").alias("_first"))
        return nodes.join(first, "_class", "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("_first", "doc_id").alias("component_id"))

    def first_documents(self) -> DataFrame:
        """The documents as they came, but of each class only the one with the smallest id.

        Documents without words or without an id are in no class and stay; of equal rows one stays.
        Rows with one id and different texts are judged each by its own text.
        """
        nodes = self.linked_rows().filter("n > 0 AND doc_id IS NOT NULL")
        row = F.struct("doc_id", "text_key")
        first = nodes.groupBy("_class").agg(F.min(row).alias("_first"))
        linked = nodes.join(first, "_class").filter(row != F.col("_first")).select(
            "doc_id", F.col("text_key").alias("_text_key")).distinct()
        rows = self.rows.withColumn("_text_key", F.xxhash64("text")).join(linked, ["doc_id", "_text_key"], "left_anti")
        same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
        return rows.withColumn("_turn", F.row_number().over(same)).filter("_turn = 1").select(*self.rows.columns)
