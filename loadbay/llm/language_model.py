"""Scoring texts with a Katz backoff language model.

The model counts single words and word pairs. Good-Turing discounts take a
little from counts that were seen rarely. What a context's discounts free goes
to the words that never followed it, in proportion to their single
probabilities, with a weight that makes the probabilities after every context
add up to exactly 1.

Every word and every pair is in a table. A word is known by a code: its place
among the words from a share of ``FREQUENT`` on, or else its hash, which is
negative. Tasks hold the frequent words and pairs, at most ``1 / FREQUENT``
each at any size of the corpus. All other pairs lie in buckets of bounded size,
those after a rare context together and those after a frequent one spread. Texts
send their pairs to the buckets, packed in arrays, and get sums back.

Each token but the end is the context of one other, and the first context of a
text stands for its end. So counts of contexts are counts of words, and a
bucket knows both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from loadbay.llm.tables import stored
from loadbay.llm.words import mix, slices, words

#: Words and pairs from this share on are looked up in the tasks.
FREQUENT = 5e-7
#: Counts above this are trusted as they are.
TRUSTED = 5
#: Tokens of the corpus for each bucket of pairs.
BUCKET_TOKENS = 3_000_000
#: Tokens that a task counts or looks up together.
COUNT_TOKENS = 400_000
NEGATIVE = np.uint64(1 << 63)
END = np.uint64(0x2545F4914F6CDD1D) | NEGATIVE  # stands for the end of a text


class Model(NamedTuple):
    """``word_table`` has ``word``, ``n`` and ``log_p`` of every word that is not
    frequent. ``pair_table`` has a row for each ``bucket`` with its pairs in
    arrays, and rows with what rare words add to a rare context's followers.
    The rest serves the tasks: frequent words (sorted hashes) with counts, log
    probabilities and the logs of a count's worth and of the backoff weight
    after them; frequent pairs (sorted keys) with log probabilities."""

    word_table: DataFrame
    pair_table: DataFrame
    buckets: int
    tokens: int
    distinct: int
    log_unknown: float
    factors: np.ndarray
    word: np.ndarray
    count: np.ndarray
    log_p: np.ndarray
    log_share: np.ndarray
    log_backoff: np.ndarray
    pair: np.ndarray
    pair_log_p: np.ndarray


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and word hash, as a negative number, of every token: lower-case
    A-Z, split at ASCII white space, and one end after each text."""
    found = words(pc.ascii_lower(texts))
    size = np.bincount(found.doc, minlength=len(texts)) + 1
    out = np.full(size.sum(), END)
    inner = np.ones(len(out), bool)
    inner[np.cumsum(size) - 1] = False
    out[inner] = found.hash | NEGATIVE
    return np.repeat(np.arange(len(texts)), size), out.view(np.int64)


def lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Positions of ``wanted`` in the sorted ``keys``, -1 where absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def discounts(times: dict[int, int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``TRUSTED``, from how many n-grams
    were seen once, twice and so on. Where those numbers are too small or
    irregular for a factor between 0 and 1, half a count is taken off."""
    out = np.ones(TRUSTED + 1)
    beyond = (TRUSTED + 1) * times.get(TRUSTED + 1, 0) / max(1, times.get(1, 0))
    for r in range(1, TRUSTED + 1):
        expected = (r + 1) * times.get(r + 1, 0) / (r * max(1, times.get(r, 0)))
        factor = (expected - beyond) / (1 - beyond) if beyond < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


def _discounted(n: Column, factors: np.ndarray) -> Column:
    return n * F.coalesce(F.get(F.array(*map(F.lit, factors.tolist())), n.cast("int")), F.lit(1.0))


def codes(word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    at = lookup(frequent, word)
    return np.where(at >= 0, at, word)


def before(doc: np.ndarray, code: np.ndarray, end: int) -> np.ndarray:
    """The code before each token; a text starts after an end."""
    out = np.r_[end, code[:-1]]
    out[np.r_[True, doc[1:] != doc[:-1]][:len(out)]] = end
    return out


def pair_keys(context: np.ndarray, code: np.ndarray) -> np.ndarray:
    return mix(mix(context.view(np.uint64)) + code.view(np.uint64))


def _bucket(context: np.ndarray, pair: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(np.where(context >= 0, pair, context.view(np.uint64))) % np.uint64(buckets)).astype(np.int32)


def _packed(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Each run of ``values`` between two ``bounds``, compressed. First bytes stand
    together, then second ones and so on, since most high bytes are zero."""
    compress = zstandard.ZstdCompressor(level=1).compress
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return pa.array([compress(rows[a:b].T.tobytes()) for a, b in zip(bounds, bounds[1:])], pa.binary())


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    decompress, size = zstandard.ZstdDecompressor().decompress, np.dtype(kind).itemsize
    runs = [np.frombuffer(decompress(value.as_buffer()), np.uint8).reshape(size, -1).T for value in column if value.is_valid]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, size), np.uint8), *runs])).view(kind).ravel()


def _starts(*values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    new = np.zeros(len(values[0]), bool)
    new[:1] = True
    for value in values:
        new[1:] |= value[1:] != value[:-1]
    return np.flatnonzero(new)


def _count_words(docs: DataFrame) -> DataFrame:
    def summed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gathered in _gathered(batches):
            yield summed([word for _, word in gathered])

    return stored(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                  "words", free_shuffles=True)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Tokens of some slices of texts at a time."""
    gathered, size = [], 0
    for batch in batches:
        for _, texts in slices(batch.column("text")):
            gathered.append(tokens(texts))
            size += len(gathered[-1][0])
            if size >= COUNT_TOKENS:
                yield gathered
                gathered, size = [], 0
    if gathered:
        yield gathered


PAIRS = "bucket int, context binary, word binary, n binary"


def _count_pairs(docs: DataFrame, frequent: np.ndarray, end: int, buckets: int) -> DataFrame:
    """One row for each bucket with its pairs, in the order of their keys."""

    def summed(context: np.ndarray, word: np.ndarray, n: np.ndarray, by_bucket: bool) -> pa.Table:
        pair = pair_keys(context, word)
        bucket = _bucket(context, pair, buckets)
        order = np.lexsort((pair, bucket)) if by_bucket else np.argsort(pair)
        first = _starts(pair[order])
        n = np.add.reduceat(n[order], first) if len(first) else n
        order = order[first]
        rows = _starts(bucket[order])
        bounds = np.r_[rows, len(order)]
        return pa.table([pa.array(bucket[order][rows]), *[_packed(bounds, v) for v in (context[order], word[order], n)]],
                        ["bucket", "context", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gathered in _gathered(batches):
            code = [codes(word, frequent) for _, word in gathered]
            context = np.concatenate([before(doc, own, end) for (doc, _), own in zip(gathered, code)])
            yield from summed(context, np.concatenate(code), np.ones(len(context), np.int64), True).to_batches()

    def merge(rows: pa.Table) -> pa.Table:
        return summed(*[_unpacked(rows.column(name)) for name in ("context", "word", "n")], False)

    return stored(docs.select("text").mapInArrow(count, PAIRS).groupBy("bucket").applyInArrow(merge, PAIRS),
                  "pairs", free_shuffles=True)


def _weights(after: np.ndarray, held: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logs of what one count is worth after a context and of its backoff weight,
    such that all probabilities after it add up to 1. A context whose counts
    free nothing gives up half a count."""
    kept = np.minimum(held, after * (1 - 0.5 / (after + 0.5)))
    return np.log10(kept / held / after), np.log10((1 - kept / after) / np.maximum(1 - lower, 1e-12))


def _less(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    return n * np.r_[factors, 1.0][np.minimum(n, len(factors))]


def train(docs: DataFrame, frequent: float = FREQUENT, bucket_tokens: int = BUCKET_TOKENS) -> Model:
    """Count all of ``docs``; a NULL text is empty and still has its end."""
    table = _count_words(docs)
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    factors = discounts({row["n"]: row["times"] for row in table.where(F.col("n") <= TRUSTED + 1)
                         .groupBy("n").agg(F.count("*").alias("times")).collect()})
    seen = table.agg(F.sum(_discounted(F.col("n"), factors))).first()[0] or 0.0
    # without any rare word, half a token is kept for unknown ones
    scale = 1 / (total + 0.5) if total - seen < 0.5 else 1 / total
    log_unknown = float(np.log10(1 - seen * scale))
    table = table.withColumn("log_p", F.log10(_discounted(F.col("n"), factors) * scale))
    rare = table.where(F.col("n") < frequent * total)
    top = table.where(F.col("n") >= frequent * total).toArrow().sort_by("word")
    word, count, log_p = (top.column(name).to_numpy() for name in ("word", "n", "log_p"))
    end, buckets = int(codes(np.array([END]).view(np.int64), word)[0]), max(1, math.ceil(total / bucket_tokens))
    pairs = _count_pairs(docs, word, end, buckets)

    def seen_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = np.bincount(np.minimum(_unpacked(batch.column("n")), TRUSTED + 2), minlength=TRUSTED + 3)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(times))), pa.array(times)], ["n", "times"])

    factors = discounts({row["n"]: row["times"] for row in pairs.select("n").mapInArrow(seen_times, "n long, times long")
                         .groupBy("n").agg(F.sum("times").alias("times")).collect()})

    def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of each frequent context's pairs, frequent pairs, and all pairs with a rare word."""
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                context, follower, n = (_unpacked(row.column(name)) for name in ("context", "word", "n"))
                here, known = context >= 0, follower >= 0
                held = np.bincount(context[here], _less(n[here], factors), len(word))
                lower = np.bincount(context[here & known], 10 ** log_p[follower[here & known]], len(word))
                some, alone, often = np.flatnonzero(held), np.flatnonzero(~known), np.flatnonzero(n >= frequent * total)
                blank = np.zeros(len(alone) + len(often))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(some) + len(blank), row.column("bucket")[0].as_py(), np.int32)),
                    pa.array(np.r_[some, context[alone], context[often]]),
                    pa.array(np.r_[some, follower[alone], follower[often]],
                             mask=np.arange(len(some) + len(blank)) < len(some)),
                    pa.array(np.r_[held[some], blank[:len(alone)], n[often]]), pa.array(np.r_[lower[some], blank]),
                    pa.array(np.r_[np.zeros(len(some) + len(alone), bool), np.ones(len(often), bool)])],
                    ["bucket", "context", "word", "held", "lower", "often"])

    # read three times rather than stored: its rows are larger than the packed pairs
    parts = pairs.mapInArrow(followers, "bucket int, context long, word long, held double, lower double, often boolean")
    often = parts.where("often").select("context", "word", "held").toArrow()
    of_rare = (parts.where("not often and word is not null").select("bucket", "context", "word")
               .join(rare.select("word", F.pow(F.lit(10.0), "log_p").alias("p")), "word")
               .groupBy("bucket", "context").agg(F.sum("p").alias("lower")))
    of_rare = stored(of_rare, "rare-followers", free_shuffles=True)
    sums = (parts.where("word is null").select("context", "held", "lower")
            .unionByName(of_rare.where("context >= 0").select("context", F.lit(0.0).alias("held"), "lower"))
            .groupBy("context").agg(F.sum("held").alias("held"), F.sum("lower").alias("lower")).toArrow().sort_by("context"))
    log_share, log_backoff = _weights(count, sums.column("held").to_numpy(), sums.column("lower").to_numpy())
    context, follower, n = (often.column(name).to_numpy() for name in ("context", "word", "held"))
    pair = pair_keys(context, follower)
    order = np.argsort(pair)
    pair_log_p = np.log10(_less(n.astype(np.int64), factors)) + log_share[context]
    return Model(rare, pairs.unionByName(of_rare.where("context < 0").withColumnRenamed("context", "rare_context"), True),
                 buckets, total, distinct, log_unknown, factors, word, count, log_p, log_share, log_backoff,
                 pair[order], pair_log_p[order])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of
    every text. Rows that share a ``doc_id`` are added up.

    ``score`` is the log10 probability of the whole text: per token the pair's
    probability if the pair is in the model, else the context's backoff weight
    and the single probability, else that of an unknown word. ``base_score``
    uses single words with half a count added to each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    base = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    m = model._replace(word_table=None, pair_table=None)
    end = int(codes(np.array([END]).view(np.int64), m.word)[0])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each bucket the pairs to look up there, and once for each slice
        of texts the sums of what the task knows."""
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                doc, word = tokens(texts)
                code, number = codes(word, m.word), len(texts)
                context = before(doc, code, end)
                pair = pair_keys(context, code)
                here, place = context >= 0, lookup(m.pair, pair)
                held = place >= 0
                own = np.array([np.bincount(doc, minlength=number), np.bincount(doc[here], minlength=number),
                                np.bincount(doc[here], np.log10(m.count[context[here]] + 0.5) - base, number),
                                np.bincount(doc[held], m.pair_log_p[place[held]], number)], float)
                bucket = _bucket(context, pair, m.buckets)
                left = np.flatnonzero(~held)
                left = left[np.argsort(bucket[left], kind="stable")]
                runs = _starts(bucket[left], doc[left])  # a text's pairs in a bucket
                rows = _starts(bucket[left[runs]])
                bounds = np.r_[rows, len(runs)]
                tokens_of = np.r_[runs, len(left)][bounds]
                ids = batch.column("doc_id").take(pa.array(at + np.r_[doc[left[runs]], np.arange(number)]))
                last = [len(runs) + number]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.r_[bucket[left[runs[rows]]], bucket[:1]]),
                    pa.ListArray.from_arrays(pa.array(np.r_[bounds, last].astype(np.int32)), ids),
                    _packed(np.r_[bounds, last], np.r_[np.diff(np.r_[runs, len(left)]), np.zeros(number, int)].astype(np.int32)),
                    *[_packed(np.r_[tokens_of, len(left)], value[left]) for value in (context, code)],
                    _packed(np.r_[np.zeros(len(rows) + 1, int), own.size], own.T.ravel()),
                    pa.array(np.r_[np.diff(tokens_of), 0])],
                    ["bucket", "ids", "size", "context", "word", "own", "pairs"])

    def answered(questions: pa.Table, table: pa.Table) -> pa.Table:
        known_context, follower, n = (_unpacked(table.column(name)) for name in ("context", "word", "n"))
        count = _less(n, m.factors)
        keys = pair_keys(known_context, follower)

        # weights of the bucket's rare contexts, the last one standing for unknown contexts
        alone, common = known_context < 0, follower >= 0
        rare, which = np.unique(known_context[alone], return_inverse=True)
        after = np.bincount(which, n[alone], len(rare))
        p = np.zeros(len(n))
        p[common] = 10 ** m.log_p[follower[common]]
        lower = np.bincount(which, p[alone], len(rare)).astype(float)
        added = table.filter(pc.is_valid(table.column("rare_context")))
        lower[lookup(rare, added.column("rare_context").to_numpy())] += added.column("lower").to_numpy()
        log_share, log_backoff = _weights(after, np.bincount(which, count[alone], len(rare)), lower)
        after, log_share, log_backoff = np.r_[after, 0], np.r_[log_share, 0], np.r_[log_backoff, 0]

        def looked_up(questions: pa.Table) -> pa.Table:
            ids = pa.chunked_array([pc.list_flatten(chunk) for chunk in questions.column("ids").chunks],
                                   questions.schema.field("ids").type.value_type)
            run = np.repeat(np.arange(len(ids)), _unpacked(questions.column("size"), np.int32))
            context, word = (_unpacked(questions.column(name)) for name in ("context", "word"))
            place = lookup(keys, pair_keys(context, word))
            here, seen = context >= 0, place >= 0
            at = lookup(rare, context)
            share, value = log_share[at], log_backoff[at]
            share[here], value[here] = m.log_share[context[here]], m.log_backoff[context[here]]
            value[seen] = np.log10(count[place[seen]]) + share[seen]
            single = ~seen & (word >= 0)
            value[single] += m.log_p[word[single]]
            times = after[at[~here]]
            sums = np.array([np.zeros(len(ids)), np.bincount(run[~here], times > 0, len(ids)),
                             np.bincount(run[~here], np.log10(times + 0.5) - base, len(ids)), np.bincount(run, value, len(ids))])
            # rows without pairs are those with the tasks' own sums
            own = _unpacked(questions.column("own"), np.float64).reshape(-1, 4).T
            sums[:, np.bincount(run, minlength=len(ids)) == 0] += own
            further = np.flatnonzero(~seen & (word < 0))  # rare words that are new after their context
            sums = np.c_[sums, np.zeros((4, len(further)))]
            return pa.table([pc.take(ids, pa.array(np.r_[np.arange(len(ids)), run[further]])),
                             *[pa.array(value.astype(np.int64)) for value in sums[:2]], *map(pa.array, sums[2:]),
                             pa.array(np.r_[np.zeros(len(ids), int), word[further]], mask=np.arange(sums.shape[1]) < len(ids))],
                            ["doc_id", "n_tokens", "n_known", "base_score", "score", "word"])

        part = np.cumsum(questions.column("pairs").to_numpy()) // COUNT_TOKENS
        bounds = [*_starts(part), len(part)]
        return pa.concat_tables([looked_up(questions.slice(a, b - a)) for a, b in zip(bounds, bounds[1:])] or [looked_up(questions)])

    names = ["n_tokens", "n_known", "base_score", "score"]
    questions = docs.select("doc_id", "text").mapInArrow(
        asked, f"bucket int, ids array<{kind}>, size binary, context binary, word binary, own binary, pairs long")
    sums = stored(questions.groupBy("bucket").cogroup(model.pair_table.groupBy("bucket")).applyInArrow(
        answered, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, word long"),
        "scores", free_shuffles=True)
    single = sums.where("word is not null").join(model.word_table.select("word", "log_p"), "word", "left")
    single = single.withColumn("score", F.coalesce("log_p", F.lit(model.log_unknown)))
    return (sums.where("word is null").select("doc_id", *names).unionByName(single.select("doc_id", *names))
            .groupBy("doc_id").agg(*[F.sum(name).alias(name) for name in names]))
