"""Language-model scores of texts by context-tree weighting.

The model predicts a text byte by byte, each byte as eight binary decisions,
from the bytes before it. For every context of up to ``DEPTH`` bytes and every
decision, training counts give a Krichevsky-Trofimov estimate; context-tree
weighting mixes the estimates of all depths, by how well each depth codes the
training texts. These weights depend on counts alone, so a byte has the same
probability after the same context everywhere.

Spark gathers the counts and deals them by the nearest bytes, so that each task
has whole subtrees to weigh; only the few depths above these are weighed in one
place. Probabilities that are often needed are broadcast and all others joined
by shuffle, so no context is left out, however rare.

As a baseline, each text also gets its probability under smoothed word
frequencies.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedhouse.llm.batches import expand_rows, map_batches
from feedhouse.llm.rows import KEY, keyed
from feedhouse.session import checkpoint_root

DEPTH = 5
# Contexts of this many bytes are the roots of the subtrees that tasks weigh.
NEAR = 3
# Codes that make up at least one in so many of the texts' bytes are broadcast
# (there can't be more of them); the others are joined by shuffle.
SHARE = 1 << 23
# Words that make up at least one in so many training tokens are broadcast
# (there can't be more of them); counts of the others are joined by shuffle.
FREQUENT_SHARE = 300_000
HELD = 1_000_000
SLOTS = 21


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One code per byte of the texts and per text end, and where each text's
    codes begin. A code holds the bytes before (the nearest one highest, zeros
    before the start) and, lowest, the byte itself (zero at the end)."""
    pad = b"\0" * DEPTH
    data = np.frombuffer(pad + (b"\0" + pad).join(texts) + b"\0", np.uint8)
    lengths = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(DEPTH * np.arange(1, len(texts) + 1), lengths)
    codes = data[at].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        codes |= data[at - back].astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - back))
    return codes, begins


def _count_codes(texts: DataFrame) -> DataFrame:
    """Counts ``n`` of context codes in lower-cased texts, in several parts."""

    def codes(batches):
        held = [(np.empty(0, np.uint64), np.empty(0, np.int64))]

        def merged():
            all_codes, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(all_codes)
            first = np.flatnonzero(np.diff(all_codes[order], prepend=~all_codes[order[:1]]))
            return all_codes[order][first], np.add.reduceat(n[order], first) if len(first) else n

        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                lower = [t.lower() for t in batch.column(0).slice(at, 2048).to_pylist()]
                held.append(np.unique(contexts(lower)[0], return_counts=True))
                if sum(len(c) for c, _ in held) > 8 * HELD:
                    held[:] = [merged()]
                    if len(held[0][0]) > 4 * HELD:
                        yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], names=["code", "n"])
                        held[:] = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        c, n = merged()
        yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)), pa.array(n)], names=["code", "n"])

    return map_batches(texts.select(F.col("text").cast("binary")), codes, "code long, n long")


def _count_words(texts: DataFrame) -> DataFrame:
    """Counts ``n`` of words in lower-cased texts."""

    def words(batches):
        def out(held):
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(text.as_py().lower().split())
                if len(held) > HELD:
                    yield out(held)
                    held.clear()
        yield out(held)

    found = map_batches(texts.select(F.col("text").cast("binary")), words, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after eight steps up from ``x`` for precision."""
    y = x + 8
    rise = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - rise


def _context(depth: int) -> int:
    """The bits of a code that hold its ``depth`` nearest bytes."""
    return ((1 << (8 * depth)) - 1) << (8 * (DEPTH + 1 - depth))


class Subtrees:
    """Context trees of ``top`` to ``deep`` bytes, weighed for one bit of the next
    byte at a time.

    ``codes`` are distinct and in order, and ``n`` says how often training has
    each. Codes that it lacks change nothing for the others.
    """

    def __init__(self, codes: np.ndarray, n: np.ndarray, deep: int, top: int):
        self._levels, self._up = [(codes, n.astype(float))], []
        for depth in range(deep - 1, top - 1, -1):
            longer, counts = self._levels[-1]
            shorter, up = np.unique(longer & _kept(depth), return_inverse=True)
            self._levels.append((shorter, np.bincount(up, counts, len(shorter))))
            self._up.append(up)

    def weigh(self, bit: int, beyond: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Go up from the longest contexts. Returns the decisions at the top,
        named by context and the byte's bits so far, and the log probability
        of their training data. ``beyond`` gives what contexts longer than
        ``deep`` make of that of given decisions."""
        self._nodes, self._parents, byte = [], [], np.uint64(0xFF)
        for level, (codes, n) in enumerate(self._levels):
            new = np.diff(codes >> np.uint64(8 - bit), prepend=~codes[:1]) != 0
            first, node = np.flatnonzero(new), np.cumsum(new) - 1
            keys = (codes[first] & ~byte) + np.uint64(1 << bit) + ((codes[first] & byte) >> np.uint64(8 - bit))
            total = np.add.reduceat(n, first)
            ones = np.add.reduceat(n * (codes >> np.uint64(7 - bit) & np.uint64(1)), first)
            here = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - math.log(math.pi) - _log_gamma(total + 1)
            split = beyond(keys) if beyond and not level else None
            if level:
                self._parents.append(node[self._up[level - 1][below]])
                split = np.bincount(self._parents[-1], coded, len(first))
            else:
                self.node, self.keys = node, keys
            deeper, coded = np.zeros(len(first)), here
            if split is not None:
                deeper = 1 / (1 + np.exp(np.minimum(here - split, 700)))
                coded = np.logaddexp(here, split) - math.log(2)
            self._nodes.append((total > 0, (ones + 0.5) / (total + 1), deeper))
            below = first
        return keys, coded

    def mix(self, so_far, left, shorter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Go down again after ``weigh``. Contexts above the top have settled
        the part ``so_far`` of the probability of a set bit and left the weight
        ``left`` to longer ones; without these it is ``shorter``. Returns the
        same three for the decisions after the longest contexts, which are
        ``keys``; ``node`` has the place of each code's decision there."""
        for level in range(len(self._nodes) - 1, -1, -1):
            seen, one, deeper = self._nodes[level]
            shorter = np.where(seen, so_far + left * one, shorter)
            so_far, left = so_far + left * (1 - deeper) * one, left * deeper
            if level:
                down = self._parents[level - 1]
                so_far, left, shorter = so_far[down], left[down], shorter[down]
        return so_far, left, shorter


def _kept(depth: int) -> np.uint64:
    """Mask of a code's ``depth`` nearest bytes and its own byte."""
    return np.uint64(((1 << (8 * depth)) - 1) << (8 * (DEPTH + 1 - depth)) | 0xFF)


def _in_order(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns of all batches by their first one, a code or key."""
    columns = [np.concatenate(c) for c in zip(*([c.to_numpy() for c in b.columns] for b in batches))]
    if not columns:
        return []
    columns[0] = columns[0].view(np.uint64)
    order = np.argsort(columns[0])
    return [c[order] for c in columns]


def code_values(codes: DataFrame) -> DataFrame:
    """The log10 probability ``value`` of each code's byte after its context.

    ``codes`` has ``code``, its count ``n`` in training and ``times`` in the
    texts, both in any number of parts. Codes come back once, with all their
    ``times``, if these aren't zero.
    """
    near = F.shiftright("code", 8 * (DEPTH + 1 - NEAR))
    dealt = codes.withColumn("near", near).repartition("near").groupBy("near", "code")
    # each partition has all codes of the subtrees in it
    whole = dealt.agg(F.sum("n").alias("n"), F.sum("times").alias("times")).drop("near").checkpoint()
    above = _kept(NEAR - 1)

    def weigh(batches):
        columns = _in_order(batches)
        if columns:
            trees = Subtrees(*columns[:2], DEPTH, NEAR)
            for bit in range(8):
                keys, coded = trees.weigh(bit)
                yield pa.RecordBatch.from_arrays([pa.array((keys & above).view(np.int64)), pa.array(coded)], names=["key", "coded"])

    shallow = whole.groupBy(F.col("code").bitwiseAND(F.lit(int(above))).alias("code")).agg(F.sum("n").alias("n"))
    shallow = _in_order(shallow.toArrow().to_batches())
    weighed = map_batches(whole.select("code", "n"), weigh, "key long, coded double").groupBy("key").agg(F.sum("coded").alias("coded"))
    weighed = _in_order(weighed.toArrow().to_batches())
    mixed = []
    if shallow:
        trees = Subtrees(*shallow, NEAR - 1, 0)
        for bit in range(8):
            trees.weigh(bit, lambda keys: weighed[1][np.searchsorted(weighed[0], keys)])
            mixed.append((trees.keys, *trees.mix(0.0, 1.0, 0.5)))
    model = codes.sparkSession.sparkContext.broadcast(mixed)

    def finish(batches):
        columns = _in_order(batches)
        if columns:
            found, n, times = columns
            trees, value = Subtrees(found, n, DEPTH, NEAR), np.zeros(len(found))
            for bit, (keys, *shorter) in enumerate(model.value):
                at = np.searchsorted(keys, trees.weigh(bit)[0] & above)
                one = trees.mix(*(x[at] for x in shorter))[2][trees.node]
                value += np.log10(np.where(found >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
            used = times > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[used]) for c in (found.view(np.int64), times, value)], names=["code", "times", "value"])

    return map_batches(whole, finish, "code long, times long, value double")


class Frequent:
    """Values of the codes that texts have most."""

    def __init__(self, codes: np.ndarray, times: np.ndarray, values: np.ndarray):
        order = np.argsort(codes)
        self._codes, self._values = codes[order], values[order]
        # each at the one slot that its hash names, or a more frequent one
        self._slot = np.full(1 << SLOTS, ~np.uint64(0))
        self._slot_value = np.zeros(1 << SLOTS)
        order = np.argsort(times, kind="stable")
        slots = self._slots(codes[order])
        self._slot[slots], self._slot_value[slots] = codes[order], values[order]

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each code, zero for those not held, and their places."""
        slots = self._slots(codes)
        held = self._slot[slots] == codes
        values = np.where(held, self._slot_value[slots], 0.0)
        others = np.flatnonzero(~held)
        if len(others) and len(self._codes):
            at = np.minimum(np.searchsorted(self._codes, codes[others]), len(self._codes) - 1)
            known = self._codes[at] == codes[others]
            values[others[known]] = self._values[at[known]]
            others = others[~known]
        return values, others


@lru_cache(maxsize=1)
def _frequent(model) -> Frequent:
    return Frequent(*model.value)


def _code_scores(rows: DataFrame, training: DataFrame) -> DataFrame:
    """Parts of the log10 probability ``score`` of each text in ``rows``, its
    end included, with the columns of ``rows`` other than the text."""
    none = F.lit(0).cast("long")
    trained = _count_codes(training).withColumn("times", none)
    asked = _count_codes(rows).select("code", none.alias("n"), F.col("n").alias("times"))
    values = code_values(trained.unionByName(asked))
    n_bytes = rows.agg(F.coalesce(F.sum(F.octet_length("text") + F.lit(1).cast("long")), F.lit(0))).first()[0]
    often = F.col("times") >= n_bytes / SHARE
    frequent = values.where(often).toArrow()
    model = rows.sparkSession.sparkContext.broadcast(
        (frequent["code"].to_numpy().view(np.uint64), frequent["times"].to_numpy(), frequent["value"].to_numpy())
    )

    def start():
        held = _frequent(model)

        def work(texts: pa.Array):
            found, begins = contexts([t.lower() for t in texts.cast(pa.binary()).to_pylist()])
            score, rare = held.look_up(found)
            per_text = np.diff(np.searchsorted(rare, np.append(begins, len(found))))
            # a row for the text, then one for each of its rare codes
            places = np.cumsum(per_text + 1) - per_text - 1
            codes, scores = np.zeros(len(rare) + len(begins), np.int64), np.zeros(len(rare) + len(begins))
            is_text = np.zeros(len(codes), bool)
            is_text[places] = True
            codes[~is_text], scores[is_text] = found[rare].view(np.int64), np.add.reduceat(score, begins)
            return per_text + 1, [pa.array(codes, mask=is_text), pa.array(scores)]

        return work

    parts = expand_rows(rows, ["text"], [T.StructField("code", T.LongType()), T.StructField("score", T.DoubleType())], start)
    # A text's own row gets a code that no byte has and that spreads evenly.
    own = F.col("row_hash").cast("long") - F.lit(1 << 40)
    looked_up = parts.withColumn("code", F.coalesce("code", own)).join(values.where(~often).select("code", "value"), "code", "left")
    return looked_up.withColumn("score", F.col("score") + F.coalesce("value", F.lit(0.0))).drop("code", "value")


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.

    ``score`` is the log10 probability of the whole text (A-Z lower-cased, with
    its end) under the model learned from ``training``. Tokens are runs of
    anything but ASCII white space, then one end; ``n_known`` of them occur in
    training, and ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) over
    them, c being a token's training count, N all and V the distinct ones.

    Null and empty texts consist of their end. Repeated rows are scored and
    counted each. Without training texts every bit has probability one half.
    Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    known_texts = training.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    words = _count_words(known_texts).checkpoint()
    trained = known_texts.count()
    in_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    all_tokens, denominator = in_words + trained, in_words + trained + distinct + (trained > 0) + 1
    frequent = words.where(F.col("n") >= all_tokens / FREQUENT_SHARE)
    counts = frequent.toArrow()
    model = docs.sparkSession.sparkContext.broadcast(dict(zip(counts["word"].to_pylist(), counts["n"].to_pylist())))

    def start():
        count = model.value
        end = math.log10((trained + 1) / denominator)

        def work(texts: pa.Array):
            lower = [t.lower() for t in texts.cast(pa.binary()).to_pylist()]
            per_text, word, times, tokens, known, base = [], [], [], [], [], []
            for t in lower:
                split = t.split()
                rare, n_known, total = [], 0, end
                for w, n in Counter(split).items():
                    c = count.get(w)
                    if c is None:
                        rare.append((w, n))
                    else:
                        n_known += n
                        total += n * math.log10((c + 1) / denominator)
                per_text.append(1 + len(rare))
                word += [None, *(w for w, _ in rare)]
                times += [0, *(n for _, n in rare)]
                tokens += [len(split) + 1] + [0] * len(rare)
                known += [n_known + (trained > 0)] + [0] * len(rare)
                base += [total] + [0.0] * len(rare)
            types = [pa.binary(), *[pa.int64()] * 3, pa.float64()]
            return per_text, [pa.array(v, t) for v, t in zip((word, times, tokens, known, base), types)]

        return work

    kinds = {"word": T.BinaryType(), **dict.fromkeys(["times", "n_tokens", "n_known"], T.LongType()), "base_score": T.DoubleType()}
    # A 32-bit hash, as it is shuffled with every rare context: of texts that
    # share an id, or have none, one pair in 2**32 gets the mean of both scores.
    rows = keyed(docs, doc_id, text).withColumns({"row_hash": F.hash("text"), "size": F.octet_length("text")})
    parts = expand_rows(rows, ["text"], [T.StructField(n, k) for n, k in kinds.items()], start)
    # A text's own row gets a key that no word equals and that spreads evenly.
    own = F.concat(F.lit(" "), F.col("row_hash").cast("string")).cast("binary")
    looked_up = parts.withColumn("is_text", F.col("word").isNull().cast("long")).withColumn("word", F.coalesce("word", own)).join(words, "word", "left")
    seen = F.coalesce("n", F.lit(0))
    scored = looked_up.unionByName(_code_scores(rows, known_texts), allowMissingColumns=True)
    sums = scored.groupBy(*KEY, "size").agg(
        F.sum("is_text").alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.col("times") * F.log10((seen + 1) / F.lit(float(denominator)))).alias("base_score"),
        F.sum("score").alias("score"),
    )
    each = sums.select("*", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"))
    return each.select(
        F.col("row_id").alias("doc_id"),
        (F.col("n_tokens") / F.col("copies")).cast("long").alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
        (-F.col("score") / F.col("copies") / math.log10(2) / (F.col("size") + 1)).alias("bits_per_byte"),
    )
