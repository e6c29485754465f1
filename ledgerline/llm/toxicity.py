"""A toxicity score from a grammar of insults and threats, composed of weighted finite-state transducers.

Each clause is read as a string of symbols: insult, threat, target, negation,
reported speech. Four small transducers rewrite it one after the other: they
mark what is negated, what is reported, what is aimed at someone, and add up
the weights of what they read. The insults are word beginnings learned from
labelled documents; the rest of the grammar is given below.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import fit_logistic, labelled_sample, sigmoid

#: Labelled documents that terms are learned from, at most.
SAMPLE = 12_000
#: Letters of the word beginnings that may become terms.
SHORTEST, LONGEST = 3, 12
#: Evidence (log-likelihood ratio) that a term needs.
#: At least so much, and so much for each toxic document of the sample.
EVIDENCE, EVIDENCE_SHARE = 6.0, 0.04
#: What a document counts that an earlier term explains.
EXPLAINED = 0.3
THRESHOLD = 0.5

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = ".!?;:\n|"
NEXT_END = re.compile(f"[{re.escape(CLAUSE_END)}]")

# Words of the grammar's other symbols, in English, German, French and Spanish.
TARGETS = set("you your yours he she they him her them du dich dir ihr euch er sie tu toi te vous il elle ils elles "
              "tú ti usted ustedes él ella ellos ellas".split())
NEGATIONS = set("not no never isn aren wasn don nicht kein keine nie ne pas jamais non nunca jamás".split())
REPORTS = set("said says wrote writes called calls claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
THREATS = set("kill hurt destroy murder beat töten umbringen verletzen tuer frapper blesser matar golpear herir".split())

THREAT_WEIGHT = 3.0

#: Transducers as (state, symbol read) -> (next state, symbol written, weight). What is not
#: listed is copied without weight. Upper case: I insult, H threat, T target, N negation,
#: R reported speech. Lower case i, h: the same, but negated or reported.
NEGATION = {
    (0, "N"): (1, "N", 0.0),
    (1, "I"): (1, "i", -1.0),
    (1, "H"): (1, "h", -2.0),
}
REPORTED = {
    (0, "R"): (1, "R", 0.0),
    (1, "I"): (1, "i", -1.0),
    (1, "H"): (1, "h", -1.0),
}
AIMED = {
    (0, "T"): (1, "T", 0.0), (0, "I"): (2, "I", 0.0), (0, "H"): (2, "H", 0.0),
    (1, "I"): (3, "I", 1.0), (1, "H"): (3, "H", 1.0),
    (2, "T"): (3, "T", 1.0),
}
SYMBOLS = "IHTNRih"


def compose(first: dict, second: dict) -> dict:
    """One transducer that does what ``first`` and then ``second`` would do."""
    states = lambda t: sorted({0} | {s for s, _ in t} | {to for to, _, _ in t.values()})
    out = {}
    for a in states(first):
        for b in states(second):
            for read in SYMBOLS:
                a_to, middle, a_weight = first.get((a, read), (a, read, 0.0))
                b_to, written, b_weight = second.get((b, middle), (b, middle, 0.0))
                out[(a, b), read] = ((a_to, b_to), written, a_weight + b_weight)
    number = {state: i for i, state in enumerate(sorted({s for s, _ in out}))}
    return {(number[s], read): (number[to], written, w) for (s, read), (to, written, w) in out.items()}


GRAMMAR = compose(compose(NEGATION, REPORTED), AIMED)


class Scorer:
    """Finds clauses that hold an insult or a threat and scores them with the grammar."""

    def __init__(self, terms: dict[str, float], curve: tuple[float, float, float] = (-4.0, 1.5, 1.0)):
        self.terms, self.curve = terms, curve
        self._search = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_search": None}  # built anew in each Python worker

    def _hits(self, text: str) -> Iterator[int]:
        """Where words that begin with a term, or are a threat, start."""
        if self._search is None:
            self._search = ahocorasick.Automaton()
            for term in (*self.terms, *THREATS):
                self._search.add_word(term, len(term))
            self._search.make_automaton()
        for end, length in self._search.iter(text):
            start = end - length + 1
            if not start or not text[start - 1].isalpha():
                yield start

    def _symbol(self, word: str) -> tuple[str, float]:
        for k in range(min(len(word), LONGEST), SHORTEST - 1, -1):
            if word[:k] in self.terms:
                return "I", self.terms[word[:k]]
        if word in THREATS:
            return "H", THREAT_WEIGHT
        return next((s for s, words in (("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS)) if word in words), ""), 0.0

    def clause(self, text: str) -> float:
        """The weight that the grammar gives to one clause."""
        state, total, worst = 0, 0.0, 0.0
        for word in WORD.findall(text):
            symbol, weight = self._symbol(word)
            if symbol:
                state, _, more = GRAMMAR[state, symbol]
                total += more
                worst = max(worst, weight)
        return worst + total if worst else 0.0

    def weight(self, text: str | None) -> tuple[float, float]:
        """The weight of the heaviest clause, and the log of one more than the clauses that match."""
        text, done, found = (text or "").lower(), 0, []
        for start in self._hits(text):
            if start >= done:
                begin = max(text.rfind(mark, done, start) for mark in CLAUSE_END) + 1
                end = NEXT_END.search(text, start)
                done = end.start() if end else len(text)
                found.append(self.clause(text[begin:done]))
        found = [w for w in found if w > 0]
        return max(found, default=0.0), math.log1p(len(found))

    def score(self, text: str | None) -> float:
        heaviest, clauses = self.weight(text)
        return sigmoid(self.curve[0] + self.curve[1] * heaviest + self.curve[2] * clauses)


def beginnings(text: str) -> set[str]:
    """The beginnings of all words of a text that may become terms."""
    words = {word[:LONGEST] for word in WORD.findall(text.lower())}
    return {word[:k] for word in words for k in range(SHORTEST, len(word) + 1)}


def evidence(toxic: float, clean: int, toxic_docs: float, clean_docs: int) -> float:
    """Log-likelihood ratio of a term's share of toxic documents against the overall share."""
    share, base = toxic / (toxic + clean), toxic_docs / (toxic_docs + clean_docs)
    if share <= base:
        return 0.0
    return toxic * math.log(share / base) + (clean * math.log((1 - share) / (1 - base)) if clean else 0.0)


def most_evidence(toxic_docs: int, clean_docs: int) -> Column:
    """The most :func:`evidence` that a term with ``toxic`` and ``clean`` documents can have, once others explain all documents."""
    base, share = EXPLAINED * toxic_docs / (EXPLAINED * toxic_docs + clean_docs), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    against = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    return F.when(share > base, F.col("toxic") * F.log(share / base) + against).otherwise(0.0)


def choose_terms(clean: dict[str, int], clean_docs: int, toxic_docs: Iterable[set[str]]) -> dict[str, float]:
    """Terms that explain the toxic documents, by sequential covering.

    ``clean`` holds the candidate terms and how many clean documents hold each.
    Every step takes the term with the most evidence. Documents that it explains
    count less from then on, and not at all for its own beginnings and
    extensions, so words that merely accompany insults, as in copies of one
    toxic text, stay out.
    """
    docs = [[doc & clean.keys(), 1.0] for doc in toxic_docs]
    counts = Counter(term for doc, _ in docs for term in doc)
    overall, needed, terms = counts.copy(), max(EVIDENCE, EVIDENCE_SHARE * len(docs)), {}
    while counts:
        open_docs = sum(weight for _, weight in docs)
        gain = lambda t: (evidence(counts[t], clean[t], open_docs, clean_docs), len(t), t)
        best = max(counts, key=gain)
        if gain(best)[0] < needed:
            break
        terms[best] = math.log((overall[best] + 0.5) / (len(docs) + 1) * (clean_docs + 1) / (clean[best] + 0.5))
        for doc in docs:
            held, weight = doc
            if best in held:
                kin = {t for t in held if t.startswith(best) or best.startswith(t)}
                counts.subtract(dict.fromkeys(kin, weight))
                doc[:] = held - kin, EXPLAINED
                if weight > EXPLAINED:
                    counts.subtract(dict.fromkeys(doc[0], weight - EXPLAINED))
        del counts[best]
        counts = Counter({t: n for t, n in counts.items() if n > 0.5})
    return terms


def fit(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = SAMPLE) -> Scorer:
    """Learn the insults and calibrate the score on at most ``limit`` labelled documents.

    Word beginnings are counted by Spark; the driver sees the terms that can have
    enough evidence, and which of them each toxic document of the sample holds.
    Without labelled documents the grammar knows threats only.
    """
    sample = labelled_sample(docs, labels, "toxic", usable, limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, y in zip(batch.column("text"), batch.column("y").to_pylist()):
                seen[y == 1].update(beginnings(text.as_py()))
        terms = list(seen[1])  # a term that no toxic document of this part holds is counted where one does
        rest = [t for t in seen[0] if t not in seen[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms + rest, pa.string()), pa.array([seen[1][t] for t in terms] + [0] * len(rest), pa.int64()),
             pa.array([seen[0][t] for t in terms + rest], pa.int64())], ["term", "toxic", "clean"])

    sizes = {r.y == 1: r["count"] for r in sample.groupBy((F.col("y") == 1).cast("int").alias("y")).count().collect()}
    toxic_docs, clean_docs = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic_docs or not clean_docs:
        return Scorer({})
    totals = sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 2")
    odds = (F.col("toxic") / toxic_docs) / ((F.col("clean") + 0.5) / clean_docs)
    needed = max(EVIDENCE, EVIDENCE_SHARE * toxic_docs)
    able = totals.where((odds > 4) & (most_evidence(toxic_docs, clean_docs) >= needed - 1e-6))
    clean = {r.term: r.clean for r in able.orderBy("term").collect()}

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted(places[term] for term in beginnings(text.as_py()) & places.keys()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32()))], ["terms"])

    terms, places = list(clean), {term: i for i, term in enumerate(clean)}
    toxic = sample.where("y = 1").select("text").mapInArrow(hold, "terms array<int>").toArrow().column("terms")
    scorer = Scorer(choose_terms(clean, clean_docs, ({terms[i] for i in held.as_py()} for held in toxic)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [scorer.weight(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([w[i] for w in weights], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("y")], ["heaviest", "clauses", "y"])

    rows = sorted(sample.select("text", "y").mapInArrow(weigh, "heaviest double, clauses double, y int").collect())
    curve = fit_logistic(np.array([(1.0, r.heaviest, r.clauses) for r in rows]), np.array([r.y == 1 for r in rows], float), 1e-4)
    if curve[1] > 0:
        scorer.curve = tuple(map(float, curve))
    return scorer


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id, score`` for every row; the likelier toxic, the higher. Null and empty texts get the lowest score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([scorer.score(text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, scorer: Scorer, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(text.as_py()) < threshold for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
