"""Toxicity of texts whose wording may be disguised, by a noisy-channel model.

Writers hide insults as ``1d10t``, ``i d i o t`` or ``idiiiot``. Such a string is read as the output of a
noisy channel: every character opens the letters it may stand for, or nothing, and the Viterbi
algorithm finds the likeliest path through this lattice under a character trigram model of the corpus. The
restored words are then scored by what labelled texts say of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.llm.language import held_out
from lakedesk.session import checkpoint_dir

#: What symbols and digits may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e"}
SEPARATORS = " .-_*~/"
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SIZE = 64
#: Costs, in nats, of a symbol for a letter, of a separator inside a word, and of one more repetition of a letter.
SUBSTITUTED, SEPARATED, REPEATED = 1.0, 0.5, 0.5
#: Labelled texts to learn from, of each class, chosen by hash (the number expected).
SAMPLE_TEXTS = 4000
LEAST_TEXTS = 4
#: Length of the word beginnings that are learned, as endings vary, and the highest count that is told apart.
STEM = 5
MOST_TIMES = 4
THRESHOLD = 0.7
#: Chunks of text remembered by a task, some 200 bytes each.
CACHED = 400_000

_LOOKUP = np.zeros(256, np.int64)
_LOOKUP[np.frombuffer(LETTERS.encode("latin-1"), np.uint8)] = np.arange(1, len(LETTERS) + 1)
_INDEX = {letter: i + 1 for i, letter in enumerate(LETTERS)}
_LEET = re.escape("".join(STANDS_FOR))
_DISGUISED = re.compile(rf"(?<![\d{_LEET}])[{_LEET}]{{1,2}}[^\W\d_]|[^\W\d_][{_LEET}]{{1,2}}(?:$|[^\w{_LEET}])|([^\W\d_])\1\1|(?:(?<![^\W_])[^\W_][.\-_*~/]){{3}}")
_MARKS = ".,;:?\"'()[]"
_SPACED = re.compile(rf"(?<!\S)[{re.escape(_MARKS)}]*(?:\S ){{3,}}\S[!{re.escape(_MARKS)}]*(?!\S)")
_LONG_REPEAT = re.compile(r"([^\W\d_])\1{3,}")
_WORD = re.compile(r"[^\W\d_]+")


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter follows two others over all texts; place 0 of an axis stands for the edge of a word.

    The driver gets one number for each trigram of the fixed alphabet, whatever the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE ** 3, np.int64)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(0))
            for block in batched(texts, 200):  # one count serves many short texts
                codes = _LOOKUP[np.frombuffer(f"  {'  '.join(block).lower()}  ".encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:], minlength=SIZE ** 3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["trigram", "n"])

    counts = np.zeros(SIZE ** 3)
    for row in docs.select(F.col("text").cast("string")).mapInArrow(run, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.trigram] = row.n
    return counts.reshape(SIZE, SIZE, SIZE)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Nats that each letter costs after two others, shorter contexts filling in where long ones are rare."""
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + SIZE)
    double = (counts.sum(0) + 5 * single) / (counts.sum((0, 2))[:, None] + 5)
    return -np.log((counts + 5 * double) / (counts.sum(2)[:, :, None] + 5))


def restore(word: str, costs: np.ndarray, borders: bool = False) -> str:
    """The likeliest plain spelling of a disguised lower-case word; with ``borders``, a blank may also stay and part two words."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    before = ""
    for char in word:
        options = [(char, 0.0)] if char in _INDEX else [(letter, SUBSTITUTED) for letter in STANDS_FOR.get(char, "")]
        if char in SEPARATORS or char not in _INDEX and char not in STANDS_FOR:
            options.append(("", SEPARATED))
        elif char == before:
            options.append(("", REPEATED))
        if borders and char == " ":
            options.append((" ", 0.0))
        before = char
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, path) in best.items():
            for letter, price in options:
                state = (a, b) if not letter else (0, 0) if letter == " " else (b, _INDEX[letter])
                total = cost + price + (costs[a, b, _INDEX.get(letter, 0)] if letter else 0.0)
                if state not in after or total < after[state][0]:
                    after[state] = total, (path, letter) if letter else path
        best = after
    path, letters = min((cost + costs[a, b, 0], i, path) for i, ((a, b), (cost, path)) in enumerate(best.items()))[2], []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


class Reader:
    """Reads a text as plain words, each looked at once per task."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs

    def plain(self, chunk: str) -> list[str]:
        """The words of a lower-case chunk without white space, or of letters set apart by blanks; disguised ones restored."""
        words = _WORD.findall(chunk)
        if " " in chunk or _DISGUISED.search(chunk):
            disguised = _LONG_REPEAT.sub(r"\1\1\1", chunk.strip(_MARKS))
            if " " in chunk and disguised[-2:-1] != " ":  # marks after the last letter, which stand for none
                disguised = disguised.rstrip("!" + _MARKS)
            words.insert(0, restore(disguised, self.costs))
            if " " in chunk:
                words += restore(disguised, self.costs, True).split()
        return words

    def stems(self, chunk: str) -> set[str]:
        return {word[:STEM] for word in self.plain(chunk)}

    @staticmethod
    def chunks(text: str) -> list[str]:
        text = text.lower()
        return text.split() + _SPACED.findall(text)


def counted(found: Counter) -> list[str]:
    """A text's features: each stem with how often it occurs, as a stem that is common by chance tells more when it recurs."""
    return [f"{stem}{min(n, MOST_TIMES)}" for stem, n in found.items()]


def feature_counts(texts: DataFrame, costs: np.ndarray, only: frozenset[str] | None = None) -> dict[str, int]:
    """In how many of a bounded sample of texts each feature occurs; without ``only``, those in LEAST_TEXTS or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = Reader(costs), Counter()
        for batch in batches:
            for text in batch.column(0):
                own = counted(Counter(stem for chunk in reader.chunks(text.as_py() or "") for stem in reader.stems(chunk)))
                total.update(own if only is None else only.intersection(own))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["feature", "n"])

    sums = texts.select("text").mapInArrow(run, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return {row.feature: row.n for row in (sums.where(F.col("n") >= LEAST_TEXTS) if only is None else sums).collect()}


def learn(labelled: DataFrame, costs: np.ndarray, sizes: Mapping[int, int]) -> dict[str, float]:
    """The probability that a text is toxic given a feature, for features far commoner in toxic texts than by chance.

    ``labelled`` has ``text`` and ``toxic`` (1 or 0), a bounded sample of both classes; ``sizes`` has how many texts of each class there are.
    """
    toxic = feature_counts(labelled.where("toxic = 1"), costs)
    clean = feature_counts(labelled.where("toxic = 0"), costs, frozenset(toxic))
    sampled = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    n1, n0 = sampled.get(1, 0), sampled.get(0, 0)
    prior, share, found = sizes.get(1, 0) / max(1, sum(sizes.values())), n1 / max(1, n1 + n0), {}
    for feature, a in toxic.items():
        b = clean.get(feature, 0)
        part = a / (a + b)
        surprise = a * math.log(part / share) + (b * math.log((1 - part) / (1 - share)) if b else 0)
        likely, unlikely = prior * (a + 0.5) / (n1 + 1), (1 - prior) * (b + 0.5) / (n0 + 1)
        if part > share and surprise > math.log(len(toxic)) + 1 and likely > unlikely:
            found[feature] = likely / (likely + unlikely)
    return found


def score(docs: DataFrame, costs: np.ndarray, odds: Mapping[str, float]) -> DataFrame:
    """``doc_id, score, evidence`` for every row: how likely the text's most telling feature makes it toxic, and the words that have it, as restored.

    Null and empty texts, and texts without a known feature, have score 0 and no evidence.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, known = Reader(costs), {feature[:-1] for feature in odds}

        class Telling(dict):
            """The known stems of a chunk, looked for once."""

            def __missing__(self, chunk: str) -> tuple[str, ...]:
                if len(self) > CACHED:
                    self.clear()
                value = self[chunk] = tuple(known & reader.stems(chunk))
                return value

        telling = Telling().__getitem__
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column(1):
                chunks = reader.chunks(text.as_py() or "")
                found = Counter(chain.from_iterable(map(telling, chunks)))
                worst, feature = max(((odds.get(feature, 0.0), feature) for feature in counted(found)), default=(0.0, ""))
                scores.append(worst)
                evidence.append(sorted({word for chunk in chunks if feature[:-1] in telling(chunk) for word in reader.plain(chunk) if word[:STEM] == feature[:-1]}) if worst else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.string()))], names=["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, evidence array<string>")


def train_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores all of ``docs`` by a character model of them all and by ``labels`` (``doc_id, toxic``), of which a bounded sample is read."""
    checkpoint_dir(docs.sparkSession)
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_TEXTS / max(1, sizes.get(1, 0))).otherwise(SAMPLE_TEXTS / max(1, sizes.get(0, 0)))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").checkpoint()
    costs = letter_costs(trigram_counts(docs))
    return score(docs, costs, learn(labelled, costs, sizes))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = train_and_score(docs, labels.where(~held_out(3, 1)))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
