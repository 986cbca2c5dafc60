"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of insults, partly learned from labelled texts, turns every whole
text into a few densities: insults, insults near a second person, capitals,
punctuation, obfuscated spellings.  Boosted trees score them, and isotonic
regression turns the trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstream.llm import words as w
from stationstream.llm.folds import fold, sample_per_class
from stationstream.session import run_folder, ship_package

#: Labelled texts of each class that a model is fitted on, at the most.
TEXTS_PER_CLASS = 4000
LEXICON_ENTRIES = 5000
#: How many times likelier a lexicon entry is in toxic texts, and how improbable that is by chance (natural log).
LEAST_ODDS, LEAST_SURPRISE = 8, 10
#: Insults known without labels.
INSULTS = """idiot moron stupid dumb loser scum trash worthless pathetic disgusting clown fool imbecile bastard jerk creep pig filth vermin
freak coward liar idiota estupido estúpido imbécil basura asqueroso inútil payaso cretino crétin débile ordure minable dégoûtant abruti connard
dumm dummkopf trottel abschaum wertlos ekelhaft versager widerlich arschloch""".split()
SECOND_PERSON = "you your yours yourself u tu toi te vous votre vos ton tes tú ti usted ustedes vosotros du dich dir dein deine ihr euch euer sie".split()
#: Words on either side in which a second person counts as near.
NEAR = 5
STEM_BYTES = 5
#: Digits and signs that stand for letters, and the letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

LETTER = np.zeros(256, bool)
LETTER[0x41:0x5B] = LETTER[0x61:0x7B] = LETTER[0x80:] = True
DISGUISED = w.LOWER.copy()
for _sign, _letter in DISGUISES.items():
    DISGUISED[ord(_sign)] = ord(_letter)
UPPER = np.isin(np.arange(256), range(0x41, 0x5B))
#: What may stand between the letters of an obfuscated word.
FILLERS = np.isin(np.arange(256), list(b".*-_'~^+"))
FEATURES = ("insults", "learned_words", "learned_stems", "insults_near_you", "any_insult", "any_learned", "any_stem", "second_person", "capitals",
            "exclamations", "punctuation", "digits", "obfuscated", "obfuscated_insults", "log_words")


def hash_words(words: list[str]) -> np.ndarray:
    """Sorted hashes of words as ``find_words`` sees them."""
    data, offsets = w.text_buffer(pa.array(words, pa.string()))
    return np.unique(w.hash_spans(data, offsets[:-1], offsets[1:]))


@dataclass
class Lexicon:
    """Hashes of toxic words and word beginnings."""

    words: np.ndarray
    stems: np.ndarray


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[w.Words, np.ndarray, np.ndarray]:
    """Runs of letters without case, with the hashes of each and of its beginning."""
    found = w.find_words(w.LOWER[data], offsets, ~LETTER)
    long = found.ends - found.starts > STEM_BYTES
    stems = w.hash_spans(found.data, found.starts, np.minimum(found.ends, found.starts + STEM_BYTES), found.sums)
    return found, found.hashes(), np.where(long, stems, 0)


def text_features(data: np.ndarray, offsets: np.ndarray, lexicon: Lexicon, insults: np.ndarray, you: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    found, hashes, stems = letter_words(data, offsets)
    first, counts = found.first, np.maximum(found.counts, 1)
    size = np.maximum(np.diff(offsets), 1)

    def total(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(w.prefix_sums(values)[edges]).astype(float)

    plain, learned, stem = w.among(hashes, insults), w.among(hashes, lexicon.words), w.among(stems, lexicon.stems)
    person = w.among(hashes, you)
    reach = w.prefix_sums(person)
    at, text = np.arange(len(hashes)), found.text
    around = reach[np.minimum(at + NEAR + 1, first[text + 1])] - reach[np.maximum(at - NEAR, first[text])]
    near = (plain | learned | stem) & (around > 0)

    # Words written with digits, signs or fillers for letters: read them again as they are meant.
    tokens = w.find_words(data, offsets)
    runs = w.prefix_sums(np.isin(np.arange(len(data) + 1), found.starts))
    letters = w.prefix_sums(LETTER[data])
    n_letters = letters[tokens.ends] - letters[tokens.starts]
    broken = (runs[tokens.ends] - runs[tokens.starts] > 1) & (n_letters > 1) | (n_letters > 1) & (n_letters < tokens.ends - tokens.starts - 2)
    inside = np.zeros(len(data) + 1, np.int64)
    inside[tokens.starts[broken]] += 1
    inside[tokens.ends[broken]] -= 1
    keep = (np.cumsum(inside)[:-1] > 0) & ~FILLERS[data]
    moved = w.prefix_sums(keep)
    meant, starts, ends = DISGUISED[data[keep]], moved[tokens.starts[broken]], moved[tokens.ends[broken]]
    # Signs after the last letter are punctuation, not letters.
    sums = w.span_sums(meant)
    hidden = np.zeros(len(starts), bool)
    for cut in range(4):
        to = np.maximum(ends - cut, starts)
        read = w.hash_spans(meant, starts, to, sums)
        hidden |= (to > starts) & (w.among(read, insults) | w.among(read, lexicon.words))
    token_edges = tokens.first
    is_hidden = np.zeros(len(tokens.starts), bool)
    is_hidden[np.flatnonzero(broken)[hidden]] = True

    hits = [total(x, first) for x in (plain, learned, stem, near)]
    obfuscated, obfuscated_insults = total(broken, token_edges), total(is_hidden, token_edges)
    punctuation = ~LETTER & ~w.WHITESPACE & ~np.isin(np.arange(256), range(0x30, 0x3A))
    return np.stack([
        *(x / counts for x in hits), hits[0], hits[1], hits[2], total(person, first) / counts,
        total(UPPER[data], offsets) / np.maximum(total(LETTER[data], offsets), 1), total(data == 0x21, offsets) / size,
        total(punctuation[data], offsets) / size, total(np.isin(data, range(0x30, 0x3A)), offsets) / size,
        obfuscated / counts, obfuscated_insults, np.log1p(found.counts)], 1)


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Words and word beginnings far more frequent in toxic texts of (text, label).

    A text counts once for a word, and texts in which the same word follows
    count as one, so that many copies of a text weigh as one.  The driver receives at most ``LEXICON_ENTRIES`` hashes.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for rows, data, offsets in w.chunks(batch.column(0)):
                found, hashes, stems = letter_words(data, offsets)
                toxic = label[rows][found.text].astype(np.int64)
                follows = np.append(hashes[1:], w.U64(0)).view(np.int64)
                for kind, keys in enumerate((hashes, stems)):
                    real = np.unique(w.mix(keys + w.mix(found.text.astype(w.U64))), return_index=True)[1]
                    real = real[keys[real] > 0]
                    yield pa.RecordBatch.from_pydict({"stem": np.full(len(real), bool(kind)), "key": keys[real].view(np.int64), "next": follows[real], "toxic": toxic[real]})

    sizes = labelled.groupBy().agg(F.avg("label").alias("share")).first()
    base = min(max(float(sizes["share"] or 0), 1e-6), 1 - 1e-6)
    places = labelled.mapInArrow(occurrences, "stem boolean, key long, next long, toxic long").groupBy("stem", "key", "next").agg(F.max("toxic").alias("t"), F.min("toxic").alias("u"))
    seen = places.groupBy("stem", "key").agg(F.sum("t").alias("t"), F.sum(1 - F.col("u")).alias("c")).withColumn("n", F.col("t") + F.col("c"))
    surprise = lambda part, share: F.when(F.col(part) > 0, F.col(part) * F.log(F.col(part) / (F.col("n") * share))).otherwise(0.0)
    odds = F.col("t") * (1 - base) / ((F.col("c") + 0.1) * base)
    telling = (odds >= LEAST_ODDS) & (surprise("t", base) + surprise("c", 1 - base) >= LEAST_SURPRISE)
    rows = seen.where(telling).orderBy(F.desc("t"), "key").limit(LEXICON_ENTRIES).collect()
    pick = lambda stem: np.unique(np.array([r["key"] for r in rows if r["stem"] == stem], np.int64).view(w.U64))
    return Lexicon(pick(False), pick(True))


def add_features(texts: DataFrame, lexicon: Lexicon, id_col: str, text_col: str) -> DataFrame:
    """``id`` and the features of every row's text."""
    insults, you = hash_words(INSULTS), hash_words(SECOND_PERSON)
    kept = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in w.chunks(batch.column(1), w.SMALL_CHUNK_BYTES):
                values = text_features(data, offsets, lexicon, insults, you)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start:rows.stop], lists], names=["id", "features"])

    return kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, features array<double>")


def labelled_texts(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """The texts that a model is fitted on, about ``TEXTS_PER_CLASS`` of each class at the most.

    They are chosen by id before texts are read, and only the chosen ids are
    broadcast, so that no text is shuffled.  An id labelled both 0 and 1 is 1.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).alias(label_col))
    chosen = sample_per_class(known, label_col, id_col, TEXTS_PER_CLASS)
    return documents.select(id_col, text_col).join(F.broadcast(chosen), id_col)


def score_toxicity(documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``score`` from 0 to 1 for every row of ``documents``, higher for texts like those labelled 1.

    ``labelled`` has the same id and text columns and a label of 0 or 1; rows
    with a null label are ignored.  The trees see each half of them under the
    lexicon of the other half, as they will see new texts.
    A null text is empty.  With labels of one class or none, every score is
    the share of toxic labels, 0 if there is none.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return documents.select(F.col(id_col), F.lit(float(1 in classes)).alias("score"))
    folder = run_folder(spark, "toxicity")
    sample_per_class(rows, "label", "id", TEXTS_PER_CLASS).withColumn("half", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))).write.parquet(f"{folder}/labelled")
    sample = spark.read.parquet(f"{folder}/labelled")
    as_vector = lambda df: df.withColumn("features", array_to_vector("features"))
    halves = [add_features(sample.where(F.col("half") == i), learn_lexicon(sample.where(F.col("half") != i).select("text", "label")), "label", "text") for i in (0, 1)]
    halves[0].unionAll(halves[1]).withColumnRenamed("id", "label").write.parquet(f"{folder}/features")
    fresh = spark.read.parquet(f"{folder}/features")
    fresh = fresh.coalesce(2).cache()  # a bounded sample, read by a hundred small jobs
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1, labelCol="label").fit(as_vector(fresh))
    raw = lambda df: trees.transform(as_vector(df)).withColumn("raw", vector_to_array("probability")[1])
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw(fresh))
    fresh.unpersist()
    lexicon = learn_lexicon(sample.select("text", "label"))

    scored = calibration.transform(raw(add_features(documents, lexicon, id_col, text_col)))
    # The trees' own output orders texts that one step of the calibration holds.
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col("calibrated") + 0.02 * F.col("raw")))
    return scored.select(F.col("id").alias(id_col), score.alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(documents, labelled_texts(documents, labels.where(fold("doc_id", 5) != 0)))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
