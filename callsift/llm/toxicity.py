"""Toxicity of whole texts by class-conditional Kneser-Ney models of word spellings.

Two models predict each character of a word from the characters before it:
one learned from documents labelled toxic, one from ordinary ones.  Each has
its own counts of the longest character runs; below them both share one set
of backoff counts, so a rare expression is judged by how its spelling
continues what the classes have shown, and a spelling that neither knows
counts for neither.  A word's evidence is the difference of its two
log-likelihoods divided by its length, and a document is as toxic as its
most toxic word: one insult in a long text stays visible.

Every labelled training document and every character run is counted.  Up to
``SENT_RUNS`` runs, the models are sent to the workers.  Beyond that they stay
a table: each distinct word of the texts is judged once by joins with it, the
words of most texts are sent to the workers, and texts meet the others by
another join.  Both ways give the same scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.session import fresh_output_dir
from callsift.sources.tables import read_table

#: Characters in the longest run, and what is taken off each count for unseen ones.
ORDER, DISCOUNT = 5, 0.75
#: Character runs up to which the models are sent to the workers, and words that are sent where they are not.
SENT_RUNS, SENT_WORDS = 500_000, 500_000
#: Parts into which the words that hold one character run are spread.
SPREAD = 32
#: Evidence per character, in nats, at which a text is as likely toxic as not, and how fast the score turns there.
EVEN_EVIDENCE, STEEPNESS = 1.3, 6.0
TOXIC_SCORE = 0.7
#: Words whose evidence a worker remembers; when full, the memory starts anew.
MAX_WORDS = 1_000_000
WORD = re.compile(r"[^\W_]+")


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def runs(word: str) -> Iterator[str]:
    """Every character of a word, and its end, with the characters before it."""
    padded = "^" * (ORDER - 1) + word + "$"
    return (padded[i:i + ORDER] for i in range(len(word) + 1))


class SpellingModels:
    """Both classes' models; built from rows of (run, toxic count, ordinary count)."""

    def __init__(self, counts: list[tuple[str, int, int]]) -> None:
        self.runs = {run: (toxic, ordinary) for run, toxic, ordinary in counts}
        #: By context and class: how often it was seen, and how many characters followed it.
        self.contexts: dict[str, list[int]] = {}
        for run, pair in self.runs.items():
            at = self.contexts.setdefault(run[:-1], [0, 0, 0, 0])
            for side, count in enumerate(pair):
                at[side] += count
                at[2 + side] += count > 0
        # Shared backoff: in how many longer runs each shorter run occurs.
        self.shared: Counter[str] = Counter()
        self.followed: dict[str, list[int]] = {}
        longer = set(self.runs)
        for _ in range(ORDER - 1):
            found = Counter(run[1:] for run in longer)
            for run, count in found.items():
                at = self.followed.setdefault(run[:-1], [0, 0])
                at[0] += count
                at[1] += 1
            self.shared.update(found)
            longer = set(found)
        self.alphabet = len(longer) + 1
        self._words: dict[str, float] = {}
        self._ratios: dict[str, float] = {}

    def _backoff(self, run: str) -> float:
        if not run:
            return 1 / self.alphabet
        shorter = self._backoff(run[1:])
        seen, kinds = self.followed.get(run[:-1], (0, 0))
        if not seen:
            return shorter
        return (max(self.shared.get(run, 0) - DISCOUNT, 0) + DISCOUNT * kinds * shorter) / seen

    def _ratio(self, run: str) -> float:
        """Toxic minus ordinary log-likelihood of a run's last character."""
        seen = self.contexts.get(run[:-1])
        if not seen:
            return 0.0
        backoff, chance = self._backoff(run[1:]), [0.0, 0.0]
        for side, count in enumerate(self.runs.get(run, (0, 0))):
            chance[side] = (max(count - DISCOUNT, 0) + DISCOUNT * seen[2 + side] * backoff) / seen[side] \
                if seen[side] else backoff
        return math.log(chance[0] / chance[1])

    def word_evidence(self, word: str) -> float:
        """Toxic minus ordinary log-likelihood for each character of the word."""
        known, total = self._ratios, 0.0
        if len(known) > MAX_WORDS:
            known.clear()
        for run in runs(word):
            ratio = known.get(run)
            if ratio is None:
                ratio = known[run] = self._ratio(run)
            total += ratio
        return total / (len(word) + 1)

    def evidence(self, text: str | None) -> float:
        """Of the most toxic word; 0 for a text without words."""
        known, found = self._words, set(words(text))
        if len(known) + len(found) > MAX_WORDS:
            known.clear()
        for word in found:
            if word not in known:
                known[word] = self.word_evidence(word)
        return max(map(known.__getitem__, found), default=0.0)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-STEEPNESS * (self.evidence(text) - EVEN_EVIDENCE)))


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character runs of one task's texts with their counts in toxic and ordinary documents."""
    found: tuple[Counter[str], Counter[str]] = (Counter(), Counter())

    def flushed() -> pa.RecordBatch:
        counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for side in 0, 1:
            for word, count in found[side].items():
                for run in runs(word):
                    counts[side][run] += count
            found[side].clear()
        names = list(counts[0].keys() | counts[1].keys())
        return pa.RecordBatch.from_pydict({
            "run": pa.array(names, pa.string()), "toxic": pa.array([counts[0][n] for n in names], pa.int64()),
            "ordinary": pa.array([counts[1][n] for n in names], pa.int64())})

    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            found[0 if toxic == 1 else 1].update(words(text))
        if len(found[0]) + len(found[1]) > MAX_WORDS:
            yield flushed()
    yield flushed()


def learn(labelled: DataFrame, sent_runs: int = SENT_RUNS) -> SpellingModels | DataFrame:
    """Both models from all rows of (text, toxic); rows whose ``toxic`` is null teach nothing.

    More than ``sent_runs`` character runs stay a table of (run, toxic, ordinary).
    """
    counts = stored(labelled.where(F.col("toxic").isNotNull()).select("text", "toxic")
                    .mapInArrow(count_runs, "run string, toxic long, ordinary long")
                    .groupBy("run").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))
    return counts if counts.count() > sent_runs else SpellingModels([tuple(row) for row in counts.toLocalIterator()])


def stored(rows: DataFrame) -> DataFrame:
    folder = fresh_output_dir(rows.sparkSession, "toxicity")
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def context(run: Column) -> Column:
    return F.substring(run, F.lit(1), F.char_length(run) - 1)


def shorter(run: Column) -> Column:
    return F.substring(run, 2, ORDER)


def backoffs(wanted: DataFrame, longer: DataFrame, length: int, alphabet: int) -> DataFrame:
    """(run, backoff): the shared chance of each wanted run of ``length`` characters; ``longer`` are learned runs of one more."""
    run = F.col("run")
    shared = longer.groupBy(shorter(run).alias("run")).agg(F.count("*").alias("shared"))
    followed = shared.groupBy(context(run).alias("context")).agg(F.sum("shared").alias("seen"), F.count("*").alias("kinds"))
    if length == 1:
        below = wanted.withColumn("below", F.lit(1 / alphabet))
    else:
        tails = backoffs(wanted.select(shorter(run).alias("run")).distinct(), shared.select("run"), length - 1, alphabet)
        below = wanted.join(tails.select(run.alias("tail"), F.col("backoff").alias("below")), shorter(run) == F.col("tail"))
    chance = (F.greatest(F.coalesce("shared", F.lit(0)) - DISCOUNT, F.lit(0)) + DISCOUNT * F.col("kinds") * F.col("below")) / F.col("seen")
    return (below.join(shared, "run", "left").join(followed, context(run) == F.col("context"), "left")
            .select("run", F.coalesce(chance, "below").alias("backoff")))


def run_ratios(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """(run, ratio): toxic minus ordinary log-likelihood of the last character of each distinct wanted run."""
    run = F.col("run")
    alphabet = counts.select(F.substring(run, ORDER, 1)).distinct().count() + 1
    contexts = counts.groupBy(context(run).alias("context")).agg(*(
        column for side in ("toxic", "ordinary")
        for column in (F.sum(side).alias(f"{side}_seen"), F.count_if(F.col(side) > 0).alias(f"{side}_kinds"))))
    tails = backoffs(wanted.select(shorter(run).alias("run")).distinct(), counts.select("run"), ORDER - 1, alphabet)

    def chance(side: str) -> Column:
        seen = F.col(f"{side}_seen")
        count = F.greatest(F.coalesce(side, F.lit(0)) - DISCOUNT, F.lit(0))
        return F.when(seen > 0, (count + DISCOUNT * F.col(f"{side}_kinds") * F.col("backoff")) / seen).otherwise(F.col("backoff"))

    # A context that neither class has shown speaks for neither.
    return (wanted.join(contexts, context(run) == F.col("context")).join(counts, "run", "left")
            .join(tails.withColumnRenamed("run", "tail"), shorter(run) == F.col("tail"))
            .select("run", F.ln(chance("toxic") / chance("ordinary")).alias("ratio")))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of one task's texts and in how many of them each occurs."""
    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            found.update(set(words(text)))
        if len(found) > MAX_WORDS:
            yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "texts": pa.array(found.values(), pa.int64())})
            found.clear()
    yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "texts": pa.array(found.values(), pa.int64())})


def judged_words(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(word, texts, evidence) of every distinct word of the texts."""
    found = stored(docs.select("text").mapInArrow(count_words, "word string, texts long").groupBy("word").agg(F.sum("texts").alias("texts")))
    padded = F.concat(F.lit("^" * (ORDER - 1)), "word", F.lit("$"))
    held = F.transform(F.sequence(F.lit(1), F.char_length("word") + 1), lambda at: F.substring(padded, at, F.lit(ORDER)))
    spelled = found.select("word", F.explode(held).alias("run"), F.pmod(F.hash("word"), F.lit(SPREAD)).alias("part"))
    ratios = run_ratios(spelled.select("run").distinct(), counts)
    spread = ratios.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    evidence = spelled.join(spread, ["run", "part"]).groupBy("word").agg((F.sum("ratio") / (F.char_length("word") + 1)).alias("evidence"))
    return found.join(evidence, "word", "left").select("word", "texts", F.coalesce("evidence", F.lit(0.0)).alias("evidence"))


def scored_by_joins(docs: DataFrame, counts: DataFrame, sent_words: int = SENT_WORDS) -> DataFrame:
    """(doc, score): every row as a struct with its score, from models that are too large to send.

    The ``sent_words`` words of most texts are sent, so each word left to the
    join occurs in few texts.
    """
    judged = stored(judged_words(docs, counts))
    common = judged.orderBy(F.desc("texts"), "word").limit(sent_words).select("word", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast({word: evidence for word, evidence in common.toLocalIterator()})

    def divided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            best, rare = [], []
            for text in batch["text"].to_pylist():
                found = set(words(text))
                best.append(max((known[word] for word in found if word in known), default=None))
                rare.append([word for word in found if word not in known])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["content"], pa.array(best, pa.float64()), pa.array(rare, pa.list_(pa.string()))],
                ["id", "content", "evidence", "rare"])

    content = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("id"), content.alias("content"), "text")
                   .mapInArrow(divided, "id long, content string, evidence double, rare array<string>"))
    met = texts.select("id", "content", F.explode("rare").alias("word")).join(judged.select("word", "evidence").hint("merge"), "word")
    # A text without words has no evidence for either class.
    best = (texts.select("id", "content", "evidence").unionByName(met.drop("word"))
            .groupBy("id", "content").agg(F.coalesce(F.max("evidence"), F.lit(0.0)).alias("evidence")))
    rows = docs.select(F.struct("*").alias("doc"), content.alias("own"))
    same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("id")) & (F.col("own") == F.col("content"))
    return rows.join(best.hint("merge"), same).select("doc", (1 / (1 + F.exp(-STEEPNESS * (F.col("evidence") - EVEN_EVIDENCE)))).alias("score"))


def score_toxicity(docs: DataFrame, models: SpellingModels | DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) to (doc_id, text) rows; null and empty texts hold no evidence and score near 0.

    Returns (doc_id, score), one row for each row given, repeated ones included.
    """
    if isinstance(models, DataFrame):
        return scored_by_joins(docs, models).select(F.col("doc.doc_id").cast("long").alias("doc_id"), "score")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def is_held_out() -> Column:
    """A third of the documents, by their id, never teaches; it measures the models."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out third, as (text, toxic).

    Labels grow with the corpus, so they are joined by sorting at every size.
    """
    return (docs.select("doc_id", "text").where(~is_held_out())
            .join(labels.select("doc_id", "toxic").where(~is_held_out() & F.col("toxic").isNotNull()).hint("merge"), "doc_id")
            .select("text", "toxic"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.7 on."""
    docs = read_table(spark, tables_dir, "documents")
    models = learn(training_rows(docs, read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, models).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted toxic, all columns kept."""
    labels = read_table(spark, tables_dir, "labels")
    models = learn(training_rows(docs, labels))
    if isinstance(models, DataFrame):
        return (scored_by_joins(docs, models).where(F.col("score") < TOXIC_SCORE)
                .select(*(F.col(f"doc.`{name}`").alias(name) for name in docs.columns)))
    shared = spark.sparkContext.broadcast(models)
    fields = docs.schema

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text) < TOXIC_SCORE for text in batch["text"].to_pylist()],
                                        pa.bool_()))

    return docs.mapInArrow(kept, fields)
