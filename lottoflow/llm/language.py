"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed. A
byte is coded in the longest context that the tree holds; a byte that never followed it
pays the context's escape probability and is coded in the next shorter one, down to a
uniform code. A text belongs to the language that codes it in the fewest bits.

Statistics are frozen after training, so the cost of every byte in every context is worked
out once. All languages share one set of contexts, and finding the longest context is a
step from state to state. A text is then scored by table look-ups over all its bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.llm.worker import release
from lottoflow.session import saved

ORDER = 4
CONTEXTS = 4_000
TRAINING_ROWS = 1_500
UNKNOWN = "und"
_STRETCH = 1 << 19


def has_letter(text: str | None) -> bool:
    """Whether ``text`` holds a letter of any script."""
    return bool(text) and any(map(str.isalpha, text))


class PpmModel:
    """Frozen context trees of several languages, as tables of code lengths in bits."""

    def __init__(self, counts: dict[str, Counter], order: int = ORDER, contexts: int = CONTEXTS) -> None:
        """``counts``: per language, how often each run of 1 to ``order + 1`` bytes occurs.

        Each language puts its ``contexts`` most frequent contexts into the shared set, so the
        tables grow with the number of languages times the size of that set.
        """
        self.languages = sorted(counts)
        self.order = order
        total: Counter = Counter()
        for found in counts.values():
            total.update(found)
        seen = sorted({run[0] for run in total if len(run) == 1})
        self.symbols = np.zeros(256, dtype=np.int32)
        self.symbols[seen] = np.arange(1, len(seen) + 1)
        width = len(seen) + 1  # symbol 0: a byte that no language has
        chosen: set[bytes] = set()
        for found in counts.values():
            frequent = sorted((n for run, n in found.items() if len(run) <= order), reverse=True)
            least = frequent[contexts] if len(frequent) > contexts else 1
            chosen.update(run for run, n in found.items() if len(run) <= order and n > least)
        kept = [b"", *sorted(chosen, key=lambda r: (len(r), r))]
        place = {run: k for k, run in enumerate(kept)}
        after: dict[bytes, list[bytes]] = {}
        for run in total:
            if run[:-1] in place:
                after.setdefault(run[:-1], []).append(run)
        self.steps = np.zeros((len(kept), width), dtype=np.int32)
        self.bits = np.zeros((len(kept), width, len(self.languages)), dtype=np.float32)
        for context in kept:  # shorter contexts come first
            k = place[context]
            shorter = place[context[1:]] if context else k
            if context:
                self.steps[k] = self.steps[shorter]
            for column, language in enumerate(self.languages):
                found = counts[language]
                runs = [(self.symbols[run[-1]], found[run]) for run in after.get(context, []) if found[run]]
                lower = self.bits[shorter, :, column] if context else np.full(width, 8.0, dtype=np.float32)
                if not runs:
                    self.bits[k, :, column] = lower
                    continue
                codes, n = np.array(runs).T
                whole = n.sum() + len(n)
                self.bits[k, :, column] = lower - np.log2(len(n) / whole)
                self.bits[k, codes, column] = -np.log2(n / whole)
            for run in after.get(context, []):
                if len(run) <= order and run in place:
                    self.steps[k, self.symbols[run[-1]]] = place[run]

    def cost(self, text: bytes) -> np.ndarray:
        """The bits that each language needs for ``text``."""
        total = np.zeros(len(self.languages))
        width = self.steps.shape[1]
        steps, bits = self.steps.ravel(), self.bits.reshape(-1, len(self.languages))
        for at in range(0, len(text), _STRETCH):
            begin = max(0, at - self.order)
            codes = self.symbols[np.frombuffer(text, np.uint8)[begin : at + _STRETCH]]
            # After k steps the state is the longest known context of at most k bytes.
            state = np.zeros(len(codes), dtype=np.int32)
            for _ in range(self.order):
                state[1:] = steps[state[:-1] * width + codes[:-1]]
                state[0] = 0
            total += bits[(state * width + codes)[at - begin :]].sum(axis=0, dtype=np.float64)
        return total

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """The language, its posterior probability, and the bits per byte that it needs.

        A text without a letter, or none, is of unknown language with probability 0; so is every
        text if the model knows no language.
        """
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, 0.0
        data = text.encode("utf-8", "replace")
        cost = self.cost(data)
        best = int(cost.argmin())
        return self.languages[best], float(1 / np.exp2(cost[best] - cost).sum()), float(cost[best] / len(data))


def _count_runs(batches: Iterator[pd.DataFrame], order: int) -> Iterator[pd.DataFrame]:
    release()
    counts: dict[str, Counter] = {}
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            data, found = text.encode("utf-8", "replace"), counts.setdefault(language, Counter())
            for n in range(1, order + 2):
                found.update(map(bytes, zip(*(data[k:] for k in range(n)))))
    for language, found in counts.items():
        yield pd.DataFrame({"lang": language, "run": list(found), "n": list(found.values())})


def _after_frequent(runs: DataFrame, order: int, contexts: int) -> DataFrame:
    """The runs whose context, all bytes but the last, is frequent enough in some language for the trees."""
    place = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("n")))
    ranked = runs.where(F.length("run") <= order).withColumn("place", place).where(F.col("place") <= contexts + 1)
    frequent = ranked.select(F.col("run").alias("context")).distinct()
    longer = runs.where(F.length("run") > 1).withColumn("context", F.expr("substring(run, 1, length(run) - 1)"))
    longer = longer.join(frequent, "context", "left_semi").select(runs.columns)
    return runs.where(F.length("run") == 1).union(longer)


def train(
    labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
    rows: int = TRAINING_ROWS, order: int = ORDER, contexts: int = CONTEXTS,
) -> PpmModel:
    """Learn a model from ``rows`` labelled documents of each language.

    The documents with the smallest hashes of their ids are taken, with their whole texts.
    Rows with a NULL language or text are left out; without any other row the model knows
    no language. Counting runs in tasks; only runs that occur at least twice and follow one
    of the ``contexts`` most frequent contexts of a language come back.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    named = usable.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw"), F.col(id_col).alias("id"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    drawn = saved(named.withColumn("place", place).where(F.col("place") <= rows).select("id").distinct(), "training_ids")
    texts = usable.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    texts = texts.join(drawn, "id", "left_semi").select("lang", "text")
    runs = texts.mapInPandas(partial(_count_runs, order=order), "lang string, run binary, n long")
    runs = saved(runs.groupBy("lang", "run").agg(F.sum("n").alias("n")).where("n > 1"), "language_runs")
    counts: dict[str, Counter] = {}
    for batch in _after_frequent(runs, order, contexts).toArrow().to_batches():
        for language, run, n in zip(*(column.to_pylist() for column in batch.columns)):
            counts.setdefault(language, Counter())[run] = n
    return PpmModel(counts, order, contexts)


def _classify(batches: Iterator[pa.RecordBatch], model: PpmModel) -> Iterator[pa.RecordBatch]:
    release()
    for batch in batches:
        found = [model.classify(text.as_py()) for text in batch.column(-1)]
        names, scores, bits = zip(*found) if found else ((), (), ())
        columns = [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(bits, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "bits_per_byte"])


def identify(docs: DataFrame, model: PpmModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every document from its whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (posterior probability, 0 to 1) and
    ``bits_per_byte``. A text that is NULL or has no letter gets ``und`` and 0.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kind = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return rows.mapInArrow(partial(_classify, model=model), kind)


def keep_recognised(docs: DataFrame, model: PpmModel, text_col: str = "text", limit: float = 8.0) -> DataFrame:
    """The documents, with all columns, whose text is in one of the model's languages.

    A document goes if it has no letters or if even the best language needs more than
    ``limit`` bits per byte: at 8, the model says no more about the text than raw bytes do.
    A model that knows no language rejects only texts without letters. Python sees the
    texts alone; all other columns stay where they are.
    """
    def recognised(texts: pd.Series) -> pd.Series:
        release()
        found = (model.classify(text) for text in texts)
        return pd.Series([has_letter(t) and bits <= limit for t, (_, _, bits) in zip(texts, found)], dtype=bool)

    return docs.where(F.pandas_udf(recognised, "boolean")(text_col))
