"""A hierarchical Pitman-Yor language model whose counts stay on the executors.

Each context is a restaurant that seats the words following it.  All contexts
share a parent restaurant, whose customers are their tables, and the parent
falls back on a spelling model that gives any string a probability.  A token's
context is the word before it.  Rare words, and the start of a text, share
restaurants: one for each kind of the last short word.  Short words are common, and
those that often follow each other, as within one language, form a kind.

Every pair of context and word is counted in a shuffle, which deals pairs into parts of
bounded size and moves each part's pairs as arrays.  A rare word's pairs are kept
together, so that its seats in all restaurants are sampled by itself, given the
restaurants' totals; for common words these totals are broadcast and each pair stands
alone.  Probabilities are averaged over several Gibbs sweeps.  The most common pairs are
broadcast to score texts directly; all other tokens meet the model part by part.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwise.llm.text import chunks, find_words, hash_words, id_and_text
from slipwise.sources.storage import checkpoint_dir, scratch_dir

KINDS = 8
SHORT = 3  # letters of a word that is a context
END = np.uint64(1)  # the token that closes each text
END_SPELLING = -3.0  # log10 of the spelling model's probability of the end
STRENGTH = 1.0
FEW = 32
NEAR, FAR = 1 << 11, 1 << 14  # slots for contexts of two and of four letters
SHORT_WORDS = 512
PART = 250_000  # tokens of training text for each part of the model
MERGED = 1_000_000  # tokens that a task merges before it sends them
PAIRS = "part int, key array<long>, context array<int>, spelling array<float>, n array<long>"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Text:
    """What a first pass learns: how words are spelled, and which short words go together."""

    def __init__(self, letters: np.ndarray, pairs: np.ndarray):
        near, far = (part.reshape(-1, 256) for part in np.split(letters, [NEAR << 8]))
        single = near.sum(axis=0) + 1.0
        self.near = ((near + 5 * single / single.sum()) / (near.sum(axis=1, keepdims=True) + 5)).reshape(-1).astype(np.float32)
        total = far.sum(axis=1, keepdims=True) + 2
        self.far = (far / total).reshape(-1).astype(np.float32)
        self.rest = (2 / total).reshape(-1).astype(np.float32)
        self.classes = group_short_words(pairs.reshape(SHORT_WORDS, SHORT_WORDS), KINDS - 1) + 1

    def spell(self, data: np.ndarray) -> np.ndarray:
        """log10 probability of each letter after up to four others of its word."""
        near, far = letter_slots(data)
        return np.log10(self.far[far] + self.rest[far >> 8] * self.near[near])

    def spell_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """log10 probability of each of these words' spelling, its end included."""
        if not len(start):
            return np.zeros(0)
        letters, first = letters_of(data, start, end)
        return np.add.reduceat(self.spell(letters), first, dtype=np.float64)


def letters_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words, each with the space after it, and where each word begins there."""
    size = end - start + 1
    first = np.cumsum(size) - size
    return data[np.arange(size.sum()) + np.repeat(start - first, size)], first


def letter_slots(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each letter with the two and with the four before it in its word."""
    letter = _LOWER[data].astype(np.int32)
    letter[(letter >= 9) & (letter <= 13)] = 32
    before, last = [], letter
    for place in range(1, 5):
        one = np.concatenate([np.full(place, 32, np.int32), letter[:-place]])
        if before:
            one[last == 32] = 32
        before.append(one)
        last = one
    near = before[0] * 37 + before[1] * 101
    far = near + before[2] * 4099 + before[3] * 65599
    return near % NEAR << 8 | letter, (far ^ far >> 11) % FAR << 8 | letter


def group_short_words(pairs: np.ndarray, groups: int) -> np.ndarray:
    """Splits short words into groups that follow each other often, as those of one language do."""
    both = pairs + pairs.T + 1e-3
    size = np.sqrt(both.sum(axis=1))
    _, vectors = np.linalg.eigh(both / size[:, None] / size)
    place = vectors[:, -groups:]
    place = place / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-12)
    weight = size**2
    centres = [place[weight.argmax()]]
    while len(centres) < groups:
        apart = np.min([1 - place @ c for c in centres], axis=0)
        centres.append(place[(apart * weight).argmax()])
    centres = np.array(centres)
    for _ in range(20):
        group = (place @ centres.T).argmax(axis=1)
        for i in range(groups):
            if (group == i).any():
                centre = (place * weight[:, None])[group == i].sum(axis=0)
                centres[i] = centre / max(np.linalg.norm(centre), 1e-12)
    return group


def short_words(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(20)).astype(np.int64) % SHORT_WORDS


class Tokens:
    """Tokens of some texts in order, the end of each included: word hash and kind of what precedes."""

    def __init__(self, texts: list[bytes], known: Text):
        self.data, start, end, counts = find_words(texts)
        self.known, self.counts = known, counts + 1
        total = int(self.counts.sum())
        last = np.cumsum(self.counts) - 1
        inner = np.ones(total, bool)
        inner[last] = False
        self.word = np.full(total, END, np.uint64)
        self.word[inner] = hash_words(self.data, start, end) | np.uint64(1)
        self.start, self.end = np.zeros(total, np.int64), np.zeros(total, np.int64)
        self.start[inner], self.end[inner] = start, end
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        short = inner & (self.end - self.start <= SHORT)
        seen = np.maximum.accumulate(np.where(short, np.arange(total), -1))
        before = np.concatenate([[-1], seen[:-1]])
        inside = before >= (last - self.counts + 1)[self.owner]
        self.kind = np.where(inside, known.classes[short_words(self.word[before])], 0)

    def spelling(self, which: np.ndarray) -> np.ndarray:
        """log10 probability of the spelling of the tokens with these numbers."""
        found = np.full(len(which), END_SPELLING)
        words = self.word[which] != END
        found[words] = self.known.spell_words(self.data, self.start[which[words]], self.end[which[words]])
        return found.round(3).astype(np.float32)

    def place(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's number among the common words or -1, its context, and its key in the model.

        A common word has an even key for each context, any other word its odd hash.
        """
        at = find(common, self.word)
        before = np.concatenate([[-1], at[:-1]])
        before[np.cumsum(self.counts) - self.counts] = -1
        context = np.where(before >= 0, before + KINDS, self.kind)
        return at, context, np.where(at >= 0, (at * (KINDS + len(common)) + context) * 2, self.word.view(np.int64))


def find(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of values in an ascending array, -1 for those that it lacks."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def read_text(docs: DataFrame) -> Text:
    slots = [(NEAR + FAR) << 8, SHORT_WORDS**2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(slots), np.int64)
        for _, texts in chunks(batches):
            add_first_counts(total, texts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    # The tables' sizes are fixed, so what comes to the driver is bounded.
    table = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(sum(slots))
    total[table["slot"]] = table["n"]
    return Text(*np.split(total, slots[:1]))


def add_first_counts(total: np.ndarray, texts: list[bytes]) -> None:
    """Counts letters by context, then pairs of successive short words."""
    data, start, end, counts = find_words(texts)
    hashed = hash_words(data, start, end) | np.uint64(1)
    # Equal words have equal letters, so each is looked at once.
    _, which, times = np.unique(hashed, return_index=True, return_counts=True)
    letters, _ = letters_of(data, start[which], end[which])
    times = np.repeat(times, (end - start)[which] + 1)
    spaces = len(data) - times.sum()  # those that follow another
    letters, times = np.concatenate([letters, [32, 32]]).astype(np.uint8), np.concatenate([times, [0, spaces]])
    near, far = letter_slots(letters)
    np.add.at(total, near, times)
    np.add.at(total, far + (NEAR << 8), times)
    short = end - start <= SHORT
    word = short_words(hashed[short])
    owner = np.repeat(np.arange(len(texts)), counts)[short]
    pairs = (word[:-1] * SHORT_WORDS + word[1:])[owner[1:] == owner[:-1]]
    np.add.at(total, pairs + ((NEAR + FAR) << 8), 1)


def merge(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry for each key and context, in this order, with its spelling and the sum of its counts."""
    key, context, spelling, n = columns
    order = np.lexsort((context, key))
    key, context = key[order], context[order]
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (context[1:] != context[:-1])])[: len(key)])
    return key[first], context[first], spelling[order[first]], np.add.reduceat(n[order], first) if len(first) else n


def _count_words(docs: DataFrame, known: Text) -> DataFrame:
    """How often each word occurs, with its spelling."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns in _merged(batches, found):
            yield pa.RecordBatch.from_arrays([pa.array(columns[i]) for i in (0, 2, 3)], ["key", "spelling", "n"])

    def found(_: list, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        tokens = Tokens(texts, known)
        word, which, times = np.unique(tokens.word.view(np.int64), return_index=True, return_counts=True)
        return word, np.zeros(len(word), np.int32), tokens.spelling(which), times

    rows = docs.mapInArrow(count, "key long, spelling float, n long")
    return _keep(rows.groupBy("key").agg(F.max("spelling").alias("spelling"), F.sum("n").alias("n")), "words")


def _merged(batches: Iterator[pa.RecordBatch], found: Callable) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """What ``found`` gives for the texts of a task, merged for about a million entries at a time."""
    parts: list[tuple[np.ndarray, ...]] = []
    size = 0
    for ids, texts in chunks(batches):
        parts.append(found(ids, texts))
        size += len(parts[-1][0])
        if size > MERGED:
            yield size, merge(*map(np.concatenate, zip(*parts, strict=True)))
            parts, size = [], 0
    if parts:
        yield size, merge(*map(np.concatenate, zip(*parts, strict=True)))


def part_of(key: np.ndarray, parts: int) -> np.ndarray:
    return ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)


def deal(part: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> dict[str, pa.Array]:
    """One row for each part, with a list of its entries for each column."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
    offsets = pa.array(np.append(first, len(part)).astype(np.int32))
    lists = {name: pa.ListArray.from_arrays(offsets, pa.array(values).take(pa.array(order))) for name, values in columns.items()}
    return {"part": pa.array(part[first]), **lists}


def flat(rows: pa.RecordBatch | pa.Table, *names: str) -> tuple[np.ndarray, ...]:
    """The entries of all rows' lists."""
    return tuple(pc.list_flatten(rows[name]).to_numpy() for name in names)


def _count_pairs(docs: DataFrame, known: Text, common: Broadcast, parts: int) -> DataFrame:
    """How often each word occurs in each context: a row for each part, with sorted lists."""
    names = ("key", "context", "spelling", "n")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, columns in _merged(batches, found):
            yield pa.RecordBatch.from_pydict(deal(part_of(columns[0], parts), dict(zip(names, columns, strict=True))))

    def found(_: list, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        tokens = Tokens(texts, known)
        at, context, key = tokens.place(common.value)
        # A common word's key tells its context, and its spelling is known.
        rare = np.flatnonzero(at < 0)
        spelling = np.zeros(len(key), np.float32)
        spelling[rare] = tokens.spelling(rare)
        return key, np.where(at < 0, context, 0).astype(np.int32), spelling, np.ones(len(key), np.int64)

    def add(rows: pa.Table) -> pa.Table:
        columns = merge(*flat(rows, *names))
        return pa.table(deal(np.full(len(columns[0]), rows["part"][0].as_py(), np.int32), dict(zip(names, columns, strict=True))))

    return _keep(docs.mapInArrow(count, PAIRS).groupBy("part").applyInArrow(add, PAIRS), "word-pairs")


def _keep(rows: DataFrame, name: str) -> DataFrame:
    """The rows computed once; files with columns take a fraction of a checkpoint's space.

    Nothing reads the shuffles behind them again, so Spark drops those at once.
    """
    spark = rows.sparkSession
    table, setting = scratch_dir(spark, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        rows.write.parquet(table)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(rows.schema).parquet(table)


@functools.lru_cache(maxsize=4)
def _seatings(discount: float) -> np.ndarray:
    """Log weight of all ways to seat n customers at t tables, for n and t up to FEW."""
    ways = np.full((FEW + 1, FEW + 1), -np.inf)
    ways[1, 1] = 0.0
    for n in range(1, FEW):
        t = np.arange(1, n + 1)
        ways[n + 1, 1 : n + 1] = ways[n, 1 : n + 1] + np.log(n - discount * t)
        ways[n + 1, 1 : n + 2] = np.logaddexp(ways[n + 1, 1 : n + 2], ways[n, : n + 1])
    return ways


def draw(seeds: np.ndarray, step: int) -> np.ndarray:
    """A random number between 0 and 1 for each seed and step, whatever stands around it."""
    mixed = seeds + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, seeds: np.ndarray, step: int) -> np.ndarray:
    """Samples how many tables each dish's customers occupy, given all other dishes.

    ``opening`` is the weight of a new table.  Each dish has its own seed, so that the
    result does not depend on the order or grouping of rows.  Up to FEW customers the exact
    distribution is used; for more, the normal one that it approaches.
    """
    tables = np.minimum(customers, 1)
    ways = _seatings(discount)
    for n in range(2, FEW + 1):
        rows = np.flatnonzero(customers == n)
        if len(rows):
            weight = ways[n, 1 : n + 1] + np.log(opening[rows])[:, None] * np.arange(1, n + 1)
            chance = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[rows] = 1 + (chance < draw(seeds[rows], step)[:, None] * chance[:, -1:]).sum(axis=1)
    rows = np.flatnonzero(customers > FEW)
    if len(rows):
        n, a = customers[rows].astype(float), opening[rows]
        # Table sizes follow a series in z; find the z at which they add up to n on average.
        low, high = np.full(len(n), -80.0), np.zeros(len(n))
        for _ in range(50):
            rest = (low + high) / 2  # log(1 - z)
            over = np.log(a) + np.log(-np.expm1(rest)) + (discount - 1) * rest > np.log(n)
            low, high = np.where(over, rest, low), np.where(over, high, rest)
        z = -np.expm1(low)
        mean = -a * np.expm1(discount * low) / discount
        spread = n + a * z**2 * (1 - discount) * np.exp((discount - 2) * low)
        variance = np.maximum(0.0, mean - n**2 / spread)
        normal = np.sqrt(-2 * np.log(draw(seeds[rows], step))) * np.cos(2 * np.pi * draw(seeds[rows], step + 1))
        tables[rows] = np.clip(np.rint(mean + normal * np.sqrt(variance)), 1, n)
    return tables


class Restaurants:
    """Totals that every word's seating depends on: customers and tables by context, and those of the parent."""

    def __init__(self, words: np.ndarray, spelling: np.ndarray):
        """``words`` are the common ones, ascending."""
        self.words, self.letters = words, _letters(spelling)
        self.contexts = KINDS + len(words)
        self.discount, self.above = 0.5, 0
        self.customers = self.tables = np.zeros(self.contexts)
        self.common = np.ones(len(words))

    def update(self, totals: np.ndarray, sweep: int) -> None:
        """Takes over what :meth:`count` found in all rows."""
        c = self.contexts
        self.customers, self.tables, guests, (above, ones, twos) = np.split(totals, [c, 2 * c, 2 * c + len(self.words)])
        self.discount = min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))
        self.above = above + len(self.words) if sweep == 0 else self.above
        self.common, tables = self.parent(guests.astype(np.int64), self.letters, self.words, 2 * sweep)
        self.above = above + tables.sum()

    def parent(self, guests: np.ndarray, letters: np.ndarray, seeds: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Probability of words in the parent restaurant, and their tables there."""
        opening = (STRENGTH + self.discount * self.above) * letters
        tables = seat(guests, opening, self.discount, seeds, step)
        return (guests - self.discount * tables + opening) / (STRENGTH + self.tables.sum()), tables

    def opening(self) -> np.ndarray:
        """log10 of what each context leaves to the parent."""
        return np.log10((STRENGTH + self.discount * self.tables) / (STRENGTH + self.customers))

    def unseen(self) -> float:
        """log10 of what the parent leaves to the spelling of new words."""
        return float(np.log10((STRENGTH + self.discount * self.above) / (STRENGTH + self.tables.sum())))

    def count(self, rows: Rows, sweeps: int) -> np.ndarray:
        """What these rows add to all totals after some sweeps; before the first, each pair has one table."""
        _, _, tables, above = self.predict(rows, sweeps)
        shared = rows.at >= 0
        return np.concatenate([
            np.bincount(rows.context, rows.counts, self.contexts),
            np.bincount(rows.context, tables, self.contexts),
            np.bincount(rows.at[shared], np.bincount(rows.owner, tables, len(rows.at))[shared], len(self.words)),
            [above[~shared].sum(), (rows.counts == 1).sum(), (rows.counts == 2).sum()],
        ])

    def predict(self, rows: Rows, sweeps: int) -> tuple[np.ndarray, ...]:
        """Probability of each pair and of each row's word in the parent, averaged over sweeps; last tables of both."""
        d, owner, shared = self.discount, rows.owner, rows.at >= 0
        opening = STRENGTH + d * self.tables[rows.context]
        tables, above = np.minimum(rows.counts, 1), np.ones(len(rows.at), np.int64)
        likely, general = np.zeros(len(owner)), np.zeros(len(rows.at))
        parent = np.zeros(len(rows.at))
        parent[shared] = self.common[rows.at[shared]]
        for sweep in range(sweeps):
            guests = np.bincount(owner, tables, len(rows.at)).astype(np.int64)
            parent[~shared], above[~shared] = self.parent(guests[~shared], rows.letters[~shared], rows.seeds[~shared], 2 * sweep)
            tables = seat(rows.counts, opening * parent[owner], d, rows.pair_seeds, 2 * sweep)
            likely += (rows.counts - d * tables + opening * parent[owner]) / (STRENGTH + self.customers[rows.context])
            general += parent
        return likely / max(1, sweeps), general / max(1, sweeps), tables, above


def _letters(spelling: np.ndarray) -> np.ndarray:
    return 10.0 ** np.maximum(spelling.astype(np.float64), -300)


class Rows:
    """Pairs of a part, sorted by key and context; ``owner`` tells each pair's place among the distinct keys."""

    def __init__(self, key: np.ndarray, context: np.ndarray, spelling: np.ndarray, counts: np.ndarray, contexts: int):
        new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
        first = np.flatnonzero(new)
        self.owner, self.counts, self.key = np.cumsum(new) - 1, counts, key[first]
        self.at, self.context = split_keys(key, context, contexts)
        self.at, self.letters = self.at[first], _letters(spelling[first])
        self.seeds = self.key.view(np.uint64)
        self.pair_seeds = self.seeds[self.owner] + (self.context + 1).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)


def split_keys(key: np.ndarray, context: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's number among the common words or -1, and its context."""
    at, own = np.divmod(key // 2, contexts)
    common = key % 2 == 0
    return np.where(common, at, -1), np.where(common, own, context)


def _restaurants(pairs: DataFrame, words: np.ndarray, spelling: np.ndarray, rounds: int) -> Restaurants:
    """Totals agreed between the rows of all tasks, after ``rounds`` passes of sampling."""
    totals = Restaurants(words, spelling)
    size = 2 * totals.contexts + len(words) + 3
    for sweep in range(rounds + 1):
        held = pairs.sparkSession.sparkContext.broadcast(totals)

        def sample(batches: Iterator[pa.RecordBatch], held: Broadcast = held, sweeps: int = min(sweep, 1)) -> Iterator[pa.RecordBatch]:
            own = np.zeros(size)
            for rows in _parts(batches):
                own += held.value.count(Rows(*rows, held.value.contexts), sweeps)
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(own[used].astype(np.int64))], ["slot", "n"])

        # Common words are limited in number, and so is what comes to the driver.
        agreed = pairs.mapInArrow(sample, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        numbers = np.zeros(size)
        numbers[agreed["slot"].to_numpy()] = agreed["n"].to_numpy()
        totals.update(numbers, sweep)
    return totals


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Key, context, spelling and count of all pairs, one part at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield flat(batch.slice(i, 1), "key", "context", "spelling", "n")


def _least_common(numbers: DataFrame, most: int) -> int:
    """A number that at most ``most`` rows of the column ``n`` reach.

    It is taken from a logarithmic scale, so that no rows need be sorted.
    """
    step = F.floor(8 * F.log2(F.col("n").cast("double"))).alias("step")
    least, so_far = 2**62, 0
    for row in sorted(numbers.groupBy(step).agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("least")).collect(), reverse=True):
        so_far += row["rows"]
        if so_far > most:
            break
        least = row["least"]
    return least


def score_texts(
    docs: DataFrame,
    held_out: Column,
    sweeps: int = 4,
    rounds: int = 2,
    common_words: int = 400_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """log10 probability of every whole text under a model learned from those not held out.

    ``held_out`` is a condition on ``doc_id``.  Returns doc_id, held_out, n_tokens (words
    and one end), n_known (tokens seen in training), train_tokens, base_score (a
    unigram model with 0.1 added to each count) and score.  Perplexity is
    ``10 ** (-score / n_tokens)``.  Null and empty texts are an end alone.  Rows of
    one id are scored together.  Without training text, spelling alone decides.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = id_and_text(docs, id_column, text_column)
    apart = F.coalesce(held_out, F.lit(False))
    training = texts.where(~apart)
    known_text = read_text(training)
    words = _count_words(training, known_text)
    train_tokens, vocabulary = (x or 0 for x in words.agg(F.sum("n"), F.count(F.lit(1))).first())
    top = words.where(F.col("n") >= _least_common(words, common_words)).toArrow()
    hashes = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, times, spelling = hashes[order], top["n"].to_numpy()[order], top["spelling"].to_numpy()[order]

    context = spark.sparkContext
    parts = 1 + train_tokens // PART
    pairs = _count_pairs(training, known_text, context.broadcast(hashes), parts)
    held = context.broadcast(_restaurants(pairs, hashes, spelling, rounds))
    least = _least_common(pairs.select(F.explode("n").alias("n")), common_words)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """log10 probabilities of the most common pairs."""
        for key, *others in _parts(batches):
            often = (others[-1] >= least) & (key % 2 == 0)
            rows = Rows(key[often], *(x[often] for x in others), held.value.contexts)
            likely = np.log10(held.value.predict(rows, sweeps)[0]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(rows.key), pa.array(likely)], ["key", "likely"])

    top = pairs.mapInArrow(predict, "key long, likely float").toArrow()
    order = np.argsort(top["key"].to_numpy())
    shared = context.broadcast((top["key"].to_numpy()[order], top["likely"].to_numpy()[order], times, known_text))

    def base(count):
        return np.log10((count + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))

    sums = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    lists = {"doc_id": "long", "key": "long", "context": "int", "spelling": "float", **sums}

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What common words and pairs give each document, and all other tokens, dealt into the model's parts."""
        keys, likely, seen, letters = shared.value
        waiting: list[tuple] = []
        for ids, own in chunks(batches):
            tokens = Tokens(own, letters)
            at, before, key = tokens.place(held.value.words)
            pair, common = find(keys, key), at >= 0
            done, rest = pair >= 0, np.flatnonzero(pair < 0)
            docs = pa.array(ids, pa.int64())
            yield block(np.full(len(ids), (ids[0] or 0) % parts, np.int32), {
                "doc_id": docs,
                "n_tokens": tokens.counts,
                "n_known": np.bincount(tokens.owner[common], minlength=len(ids)),
                "base_score": np.bincount(tokens.owner[common], weights=base(seen[at[common]]), minlength=len(ids)),
                "score": np.bincount(tokens.owner[done], weights=likely[pair[done]], minlength=len(ids)),
            })
            rare = at[rest] < 0
            spelling = np.zeros(len(rest), np.float32)
            spelling[rare] = tokens.spelling(rest[rare])
            waiting.append((docs.take(pa.array(tokens.owner[rest])), key[rest], np.where(rare, before[rest], 0).astype(np.int32), spelling))
            if sum(len(x[1]) for x in waiting) > MERGED:
                yield send(waiting)
                waiting = []
        if waiting:
            yield send(waiting)

    def send(waiting: list[tuple]) -> pa.RecordBatch:
        docs, key, before, spelling = zip(*waiting, strict=True)
        key = np.concatenate(key)
        columns = {"doc_id": pa.concat_arrays(docs), "key": key, "context": np.concatenate(before), "spelling": np.concatenate(spelling)}
        return block(part_of(key, parts), columns)

    def block(part: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
        rows = deal(part, columns)
        types = {"long": pa.int64(), "int": pa.int32(), "float": pa.float32(), "double": pa.float64()}
        missing = {name: pa.nulls(len(rows["part"]), pa.list_(types[kind])) for name, kind in lists.items() if name not in rows}
        return pa.RecordBatch.from_pydict({name: (rows | missing)[name] for name in ("part", *lists)})

    def finish(found: pa.Table, model: pa.Table) -> pa.Table:
        """Sums for each document over what is in one part."""
        restaurants = held.value
        rows = Rows(*flat(model, "key", "context", "spelling", "n"), restaurants.contexts)
        own = found.filter(pc.is_valid(found["n_tokens"]))
        rest = found.filter(pc.is_valid(found["key"]))
        key, before, spelling = flat(rest, "key", "context", "spelling")
        at, before = split_keys(key, before, restaurants.contexts)
        opening, common = restaurants.opening()[before], at >= 0
        # What a token gets if training text lacks its word, then its pair, and what if it has both.
        score = opening + restaurants.unseen() + spelling
        score[common] = opening[common] + np.log10(restaurants.common[at[common]])
        likely, general = (np.log10(x) for x in restaurants.predict(rows, sweeps)[:2])
        word = find(rows.key, key)
        known = (word >= 0) & ~common
        score[known] = opening[known] + general[word[known]]
        pair = np.where(word >= 0, find(rows.owner * restaurants.contexts + rows.context, word * restaurants.contexts + before), -1)
        score[pair >= 0] = likely[pair[pair >= 0]]
        times = np.zeros(len(key))
        times[known] = np.bincount(rows.owner, rows.counts, len(rows.key))[word[known]]
        tokens = pa.table({
            "doc_id": pc.list_flatten(rest["doc_id"]),
            "n_tokens": np.zeros(len(key), np.int64),
            "n_known": known.astype(np.int64),
            "base_score": np.where(common, 0.0, base(times)),
            "score": score,
        })
        direct = pa.table({name: pc.list_flatten(own[name]) for name in tokens.column_names})
        total = pa.concat_tables([direct, tokens]).group_by("doc_id", use_threads=False).aggregate([(name, "sum") for name in sums])
        return pa.table({"doc_id": total["doc_id"], **{name: total[f"{name}_sum"] for name in sums}})

    dealt = texts.mapInArrow(start, "part int, " + ", ".join(f"{name} array<{kind}>" for name, kind in lists.items()))
    met = dealt.groupBy("part").cogroup(pairs.groupBy("part")).applyInArrow(finish, "doc_id long, " + ", ".join(f"{name} {kind}" for name, kind in sums.items()))
    return (
        met.groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in sums])
        .select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
