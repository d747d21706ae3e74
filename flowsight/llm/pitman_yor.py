"""Language-model scores of texts by a hierarchical Pitman-Yor model.

The model spells words: it predicts each byte from the bytes before it.  Every context is a
restaurant, each byte that follows it a dish, and each occurrence a customer.  A restaurant
shares its parent, the context without its oldest byte, with all contexts that end alike; every
table that it opens sends one customer there.  Seating is sampled by Gibbs sweeps over all
restaurants, and the predictive probabilities of the later sweeps are averaged.

All texts are counted.  Restaurants never hold more than 256 dishes, so they can be dealt over
any number of tasks.  Answers to the most frequent questions (the probability of a byte after
its context, the count of a word) go to all workers in a table of bounded size; those to rarer
ones are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.words import row_of_word, text_blocks, text_bytes, word_hashes
from flowsight.session import discard, saved

END = b"\n"  # stands in no word
_WORD = np.uint64(1 << 63)  # marks keys of words; those of byte sequences are smaller
_MOST_ANSWERS = 1 << 21
_FLAT = 1 / 256  # the probability of a byte that nothing is known of
_BLOCK, _FLUSH = 2 << 20, 6_000_000


def score_texts(docs: DataFrame, context: int = 5, sweeps: int = 3, burn_in: int = 1, discount: float = 0.6, strength: float = 1.0) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text, learn): figures of the text and its score.

    Only rows where ``learn`` is true teach the model, all are scored.  A text is the sequence of
    its words, A-Z in lower case, and one end; a null text has only the end.  The result has

    * n_tokens, and n_known of them that occur in a text learnt from;
    * train_tokens, the tokens learnt from;
    * base_score, the log10 probability by word frequencies, one added to each;
    * score, the model's log10 probability, each word spelled out and followed by a space.

    ``context`` is the number of bytes (1 to 6) that the model looks back.
    """
    rows = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    counts = rows.select("text", "learn").mapInArrow(_counter(context), "key bigint, n bigint, c bigint")
    counts = saved(counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("c").alias("c")), "counts")
    words, spelled = counts.filter("key < 0"), counts.filter("key >= 0")
    ends = rows.filter("learn").count()
    known = words.agg(F.sum("c").alias("tokens"), F.count_if(F.col("c") > 0).alias("distinct")).first()
    tokens, distinct = (known["tokens"] or 0) + ends, known["distinct"] + (ends > 0)

    probability = byte_probabilities(spelled.select("key", "c"), context, sweeps, burn_in, discount, strength)
    answers = spelled.join(probability, "key").select("key", "n", F.log10("p").alias("value"))
    answers = saved(answers.unionAll(words.select("key", "n", F.col("c").cast("double").alias("value"))), "answers")
    discard(counts, probability)
    frequent = answers.filter(F.col("n") >= _bounded(answers)).select("key", "value").toArrow()  # at most _MOST_ANSWERS rows
    base = lambda c: np.log10((c + 1) / (tokens + distinct + 1))
    scorer = _scorer(context, frequent, base, ends)
    schema = "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, base_score double, score double, open array<bigint>"
    partly = saved(rows.mapInArrow(scorer, schema).withColumn("row", F.monotonically_increasing_id()), "scores")

    late = partly.select("row", F.explode("open").alias("key")).join(answers, "key")
    is_word = F.col("key") < 0
    late = late.groupBy("row").agg(
        F.count_if(is_word & (F.col("value") > 0)).alias("_known"),
        F.sum(F.when(is_word, F.log10((F.col("value") + 1) / F.lit(float(tokens + distinct + 1))))).alias("_base"),
        F.sum(F.when(~is_word, F.col("value"))).alias("_score"),
    )
    add = lambda name, more: (F.col(name) + F.coalesce(F.col(more), F.lit(0))).alias(name)
    figures = [add("n_known", "_known"), F.lit(tokens).cast("bigint").alias("train_tokens"), add("base_score", "_base"), add("score", "_score")]
    return partly.join(late, "row", "left").select("doc_id", "learn", "n_tokens", *figures)


def byte_probabilities(
    counts: DataFrame, context: int, sweeps: int = 3, burn_in: int = 1, discount: float = 0.6, strength: float = 1.0
) -> DataFrame:
    """(key, p): averaged predictive probability of the last byte of each key after the others.

    ``counts`` has key (``context`` + 1 bytes as one number) and c, how often it was seen; with
    c = 0 the key is only asked for.  In each sweep every restaurant seats the party of each dish
    anew, given the tables of its other dishes and the parent's probabilities of the last sweep.
    Restaurants of one length are seated at the same time.
    """
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, counts.count() >> 20)
    parents: dict[int, DataFrame] = {}
    samples = []
    for sweep in range(sweeps):
        seated: dict[int, DataFrame] = {}
        guests = counts
        for level in range(context, -1, -1):
            # Restaurants that share a parent come together with what is known of the parent.
            shared = F.shiftright("key", 8).bitwiseAND(F.lit(_bytes(level - 1)))
            rows = guests.select("key", "c", F.lit(None).cast("double").alias("p"), shared.alias("shared"))
            if level in parents:
                rows = rows.unionAll(parents[level].select("key", F.lit(0).cast("bigint"), "p", F.shiftright("key", 8)))
            schema = "key bigint, parent bigint, tables bigint, own double, share double"
            seat = _seater(level, discount, strength, sweep)
            seated[level] = saved(rows.repartition(tasks, "shared").drop("shared").mapInArrow(seat, schema), "seated")
            guests = seated[level].groupBy(F.col("parent").alias("key")).agg(F.sum("tables").alias("c"))
        old = list(parents.values())
        predicted = seated[0].select("key", (F.col("own") + F.col("share") * _FLAT).alias("p"))
        for level in range(1, context + 1):
            parents[level] = saved(predicted, "parents")
            above = parents[level].withColumnRenamed("key", "parent")
            predicted = seated[level].join(above, "parent").select("key", (F.col("own") + F.col("share") * F.col("p")).alias("p"))
        if sweep >= burn_in:
            samples.append(saved(predicted, "predicted"))
        discard(*old, *seated.values())
    together = samples[0]
    for sample in samples[1:]:
        together = together.unionAll(sample)
    averaged = saved(together.groupBy("key").agg(F.avg("p").alias("p")), "averaged")
    discard(*samples, *parents.values())
    return averaged


def _bytes(n: int) -> int:
    """A mask of the last ``n`` bytes."""
    return (1 << 8 * max(0, n)) - 1


def _seater(level: int, discount: float, strength: float, sweep: int, rounds: int = 3) -> Callable:
    """Seats whole restaurants: tables of each dish, and what they give to its probability."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = [batch for batch in batches if batch.num_rows]
        if not received:
            return
        rows = pa.Table.from_batches(received).sort_by("key")
        of_parent = rows.column("p").is_valid()
        known, rows = rows.filter(of_parent), rows.filter(pc.invert(of_parent))
        key, c = (rows.column(name).to_numpy() for name in ("key", "c"))
        if not len(key):
            return
        parent = key & _bytes(level)
        p = np.full(len(key), _FLAT)
        if known.num_rows:
            p = known.column("p").to_numpy()[np.searchsorted(known.column("key").to_numpy(), parent)]
        rng = np.random.default_rng([sweep, level, int(key[0]), len(key)])  # a repeated task seats alike
        starts = np.flatnonzero(np.r_[True, np.diff(key >> 8) > 0])
        size = np.diff(np.r_[starts, len(key)])
        of_restaurant = lambda x: np.repeat(np.add.reduceat(x, starts), size)
        tables = np.minimum(c, 1)
        weight = np.full(len(c), -np.inf)
        for _ in range(rounds):
            proposed, new_weight = seat_parties(c, of_restaurant(tables) - tables, p, discount, strength, rng)
            accepted = np.log(rng.random(len(c))) < new_weight - weight
            tables, weight = np.where(accepted, proposed, tables), np.where(accepted, new_weight, weight)
        everyone = strength + of_restaurant(c)
        own = (c - discount * tables) / everyone
        share = (strength + discount * of_restaurant(tables)) / everyone
        table = pa.table([pa.array(x) for x in (key, parent, tables, own, share)], ["key", "parent", "tables", "own", "share"])
        yield from table.to_batches(max_chunksize=100_000)

    return seat


def seat_parties(
    c: np.ndarray, others: np.ndarray, p: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Tables opened by each party of ``c`` customers of one dish, and the log weight of the seating.

    They come one after another and open a table or join one by the rule of the Chinese
    restaurant, ``others`` being the tables of other dishes and ``p`` the parent's probability of
    the dish.  The weights correct for choosing seats without looking ahead: a new seating
    replaces an old one with the ratio of their weights.  From the 32nd customer on, a sixteenth
    of those already seated come at once.
    """
    order = np.argsort(-c, kind="stable")
    size, others, p = c[order], others[order], p[order]
    tables, weight = np.zeros(len(c), np.int64), np.zeros(len(c))
    seated, step = 0, 1
    while (n := int(np.searchsorted(-size, -seated))) > 0:
        come = np.minimum(step, size[:n] - seated)
        new = (strength + discount * (others[:n] + tables[:n])) * p[:n]
        either = new + seated - discount * tables[:n]
        weight[:n] += come * np.log(either)
        tables[:n] += rng.binomial(come, np.minimum(1, new / either))
        seated += step
        step = max(1, seated // 16)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return tables[back], weight[back]


def _keys(text: pa.LargeStringArray, context: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all byte sequences and of all words, and the index of each row's first of either."""
    flat = pc.ascii_trim(pc.replace_substring_regex(pc.ascii_lower(text), r"[ \t-\r]+", " "), " ")
    empty, start, end, space = (pa.scalar(x, pa.large_string()) for x in ("", END.decode() * context, END.decode(), " " + END.decode()))
    tail = pc.if_else(pc.equal(pc.binary_length(flat), 0), end, space)
    data, at = text_bytes(pc.binary_join_element_wise(start, flat, tail, empty))
    key = np.zeros(len(data), np.uint64)
    for back in range(context + 1):
        key[back:] |= data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    asked = np.ones(len(data), bool)
    for i in range(context):
        asked[at[:-1] + i] = False
    words, first_word = word_hashes(text, True)
    return key[asked], at - context * np.arange(len(at)), words | _WORD, first_word


def _counter(context: int) -> Callable:
    """How often each key occurs (n), and how often in rows to learn from (c)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[bool, list[np.ndarray]] = {True: [], False: []}
        for block in text_blocks(batches, limit=_BLOCK):
            keys, first, words, first_word = _keys(block.column("text"), context)
            learn = block.column("learn").to_numpy(zero_copy_only=False)
            for part, start in ((keys, first), (words, first_word)):
                mask = learn[row_of_word(start)]
                kept[True].append(part[mask])
                kept[False].append(part[~mask])
            if sum(len(x) for parts in kept.values() for x in parts) >= _FLUSH:
                yield from totals(kept)
        yield from totals(kept)

    def totals(kept: dict[bool, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for learn, parts in kept.items():
            if parts:
                key, n = np.unique(np.concatenate(parts), return_counts=True)
                parts.clear()
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(n), pa.array(n * learn)], ["key", "n", "c"])

    return count


def _bounded(answers: DataFrame) -> int:
    """The smallest power of two that at most ``_MOST_ANSWERS`` keys reach in frequency."""
    power = F.floor(F.log2(F.col("n"))).alias("power")
    total = 0
    for power, keys in sorted(answers.groupBy(power).count().collect(), reverse=True):  # 63 rows at most
        total += keys
        if total > _MOST_ANSWERS:
            return 2 << power
    return 1


def _scorer(context: int, frequent: pa.Table, base: Callable, ends: int) -> Callable:
    """Adds up what is known of each text, and lists the keys that are still open."""
    key = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(key)
    key, value = key[order], frequent.column("value").to_numpy()[order]

    def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, inverse, _ = np.unique(keys, return_inverse=True, return_counts=True)
        at = np.minimum(np.searchsorted(key, distinct), max(0, len(key) - 1))
        found = key[at] == distinct if len(key) else np.zeros(len(distinct), bool)
        return np.where(found, value[at] if len(key) else 0.0, 0.0)[inverse], found[inverse]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=_BLOCK):
            keys, first, words, first_word = _keys(block.column("text"), context)
            n = block.num_rows
            row, word_row = row_of_word(first), row_of_word(first_word)
            log_p, found = look_up(keys)
            count, word_found = look_up(words)
            by_word = np.bincount(word_row, np.where(word_found, base(count), 0), n) + base(ends)
            known = np.bincount(word_row, count > 0, n).astype(np.int64) + (ends > 0)
            open_keys = np.r_[keys[~found], words[~word_found]]
            open_rows = np.r_[row[~found], word_row[~word_found]]
            order = np.argsort(open_rows, kind="stable")
            ends_at = np.searchsorted(open_rows[order], np.arange(n + 1)).astype(np.int32)
            left = pa.ListArray.from_arrays(pa.array(ends_at), pa.array(open_keys[order].view(np.int64)))
            figures = [np.diff(first_word) + 1, known, by_word, np.bincount(row, log_p, n)]
            columns = [block.column("doc_id"), block.column("learn"), *map(pa.array, figures), left]
            yield pa.record_batch(columns, ["doc_id", "learn", "n_tokens", "n_known", "base_score", "score", "open"])

    return score
