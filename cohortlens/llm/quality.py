"""Text quality by weak supervision.

Simple rules look at measures of a text, such as its share of repeated words, and
vote good, bad or abstain. No rule decides alone. Expectation-maximisation finds,
from all documents' votes and without labels, how often each rule votes good on
good and on bad texts; a document is kept if its votes make good quality likely.

All work runs in Spark's own functions. The corpus is reduced to the counts of
its distinct vote patterns, at most 3 to the power of the number of rules, so the
fitting loop never touches documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.storage import fresh_dir

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def measure(text: Column) -> Column:
    """Measures of a text as a struct; a null text has no words, as an empty one.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (lines with a
    word equal to an earlier line), ``n_repeat_words`` (words in three-word
    windows that the text has twice or more), ``n_letters``, ``n_upper`` (capital
    letters) and ``n_stops`` (full stops, question and exclamation marks at a
    word's end).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return _with_names(
        words,
        lambda words: _with_names(
            lines,
            lambda lines: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _removed(text, SYMBOLS).alias("n_symbols"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).alias("n_repeat_words"),
                _removed(text, r"\p{L}+").alias("n_letters"),
                _removed(text, r"\p{Lu}+").alias("n_upper"),
                _removed(text, r"[.!?]+(?=[\x20\x09-\x0D]|$)").alias("n_stops"),
            ),
        ),
    )


def _with_names(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _removed(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that ``pattern`` matches."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the starts of
    repeated windows are then put in order, and each adds the words up to the
    next start, three at most.
    """
    last = F.size(words) - 3
    windows = F.when(
        last >= 0,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                lambda i: F.struct(
                    F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"),
                    i.alias("start"),
                ),
            )
        ),
    )
    starts = _with_names(
        windows,
        lambda rows: F.sort_array(
            F.array_distinct(
                F.flatten(
                    F.array_compact(
                        F.transform(
                            rows,
                            lambda row, i: F.when(
                                row["hash"] == F.get(rows, i + 1)["hash"],
                                F.array(row["start"], F.get(rows, i + 1)["start"]),
                            ),
                        )
                    )
                )
            )
        ),
    )
    covered = _with_names(
        starts,
        lambda starts: F.aggregate(
            F.transform(
                starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3)))
            ),
            F.lit(0).cast("long"),
            lambda total, words: total + words,
        ),
    )
    return F.coalesce(covered, F.lit(0).cast("long"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, F.lit(0)).when(good, F.lit(1))


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on the measures ``m``: 1 good, 0 bad, null abstains."""
    per_word = lambda name: m[name] / F.greatest(m["n_words"], F.lit(1))
    chars = F.greatest(m["word_chars"], F.lit(1))
    return {
        "symbols": _vote(per_word("n_symbols") < 0.02, per_word("n_symbols") > 0.2),
        "repetition": _vote(per_word("n_repeat_words") < 0.1, per_word("n_repeat_words") > 0.3),
        "letters": _vote(m["n_letters"] / chars > 0.94, m["n_letters"] / chars < 0.88),
        "capitals": _vote(m["n_upper"] / chars < 0.15, m["n_upper"] / chars > 0.4),
        "sentences": _vote(
            per_word("n_stops").between(0.02, 0.25), (per_word("n_stops") < 0.004) | (per_word("n_stops") > 0.5)
        ),
        "word_length": _vote(
            per_word("word_chars").between(3, 9), ~per_word("word_chars").between(2, 14)
        ),
        "lines": _vote(
            (m["n_lines"] >= 3) & (m["n_dup_lines"] == 0), m["n_dup_lines"] > 0.3 * m["n_lines"]
        ),
    }


@dataclass(frozen=True)
class VoteModel:
    """``good_share`` of all documents, and for each rule the chance that it votes
    good, given that it votes, on a good and on a bad document."""

    good_share: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def odds_against(self, rule: str, vote: int) -> float:
        """How much likelier this vote is on a bad document than on a good one."""
        good, bad = self.on_good[rule], self.on_bad[rule]
        return bad / good if vote else (1 - bad) / (1 - good)

    def probability_of(self, pattern: dict[str, int | None]) -> float:
        """Posterior probability of good quality; abstentions tell nothing."""
        odds = (1 - self.good_share) / self.good_share
        for rule in self.on_good:
            if pattern[rule] is not None:
                odds *= self.odds_against(rule, pattern[rule])
        return 1 / (1 + odds)

    def probability(self, votes: dict[str, Column]) -> Column:
        """The same as a column."""
        odds = F.lit((1 - self.good_share) / self.good_share)
        for rule, vote in votes.items():
            odds = odds * F.when(vote == 1, self.odds_against(rule, 1)).when(
                vote == 0, self.odds_against(rule, 0)
            ).otherwise(1.0)
        return 1 / (1 + odds)


def fit(voted: DataFrame, rules: list[str], rounds: int = 100) -> VoteModel:
    """Fit a ``VoteModel`` to the vote columns ``rules`` of all rows of ``voted``.

    The start assumes that most documents are good and that good ones are rarely
    voted bad, which settles which of the two classes is called good. One vote of
    each kind is added to every count, so an empty table gives a model.
    """
    patterns = [row.asDict() for row in voted.groupBy(*rules).count().collect()]
    model = VoteModel(0.8, dict.fromkeys(rules, 0.95), dict.fromkeys(rules, 0.5))
    for _ in range(rounds):
        sums = dict.fromkeys([(rule, kind, vote) for rule in rules for kind in "gb" for vote in (0, 1)], 1.0)
        good_total = bad_total = 1.0
        for pattern in patterns:
            good = pattern["count"] * model.probability_of(pattern)
            bad = pattern["count"] - good
            good_total, bad_total = good_total + good, bad_total + bad
            for rule in rules:
                if pattern[rule] is not None:
                    sums[rule, "g", pattern[rule]] += good
                    sums[rule, "b", pattern[rule]] += bad
        rate = lambda rule, kind: sums[rule, kind, 1] / (sums[rule, kind, 0] + sums[rule, kind, 1])
        model = VoteModel(
            good_total / (good_total + bad_total),
            {rule: rate(rule, "g") for rule in rules},
            {rule: rate(rule, "b") for rule in rules},
        )
    return model


def base_failed(m: Column) -> Column:
    """Too few words, or most of them repeated: no vote can save such a text."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def score(measured: DataFrame, measures: str = "measures") -> DataFrame:
    """Add ``quality`` (probability) and ``kept`` to rows with a struct of measures.

    ``measured`` is read twice: once to fit the vote model, once to score.
    """
    rules = votes(F.col(measures))
    model = fit(measured.select(*(vote.alias(rule) for rule, vote in rules.items())), list(rules))
    quality = model.probability(rules)
    return measured.withColumns(
        {"quality": quality, "kept": ~base_failed(F.col(measures)) & (quality >= 0.5)}
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is of good quality, unchanged.

    Texts of under 50 words, null texts included, never pass. Repeated rows share
    one verdict.
    """
    judged = score(docs.select(F.struct("*").alias("row"), measure(F.col(text)).alias("measures")))
    return judged.where("kept").select("row.*")


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict for every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = fresh_dir(spark, "text-measures")
    docs.select("doc_id", measure(F.col("text")).alias("measures")).write.parquet(path)
    m = F.col("measures")
    return score(spark.read.parquet(path)).select(
        "doc_id", "measures.*", base_failed(m).alias("base_failed"), "quality", "kept"
    )
