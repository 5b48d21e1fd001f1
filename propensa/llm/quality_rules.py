"""Filter documents by quality, using a label model to combine rule votes into a posterior."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.frames import row_key, materialize, clean_text_col, exclude_by_key
from propensa.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The most common English, German, French and Spanish stop words, one language per line.
STOP_WORDS = """
    a an and are as at be by for from have in is it of on or that the this to was with
    auf das dem den der des die ein eine für ist mit nicht sich und von zu
    dans de du en est et la le les pas pour que qui sur un une
    con del el es las lo los no para por se una y
""".split()

_PLAIN_WORD_PATTERN = (
    r"""["'(«“„¿¡]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+["')»”]?[.,;:!?]?["')»”]?(?!\S)"""
)

# Each signal counts its pattern's matches in the text's shape: the text with each run of lowercase
# letters collapsed to one character, which leaves about a third of the characters to search.
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_capitals": r"\p{Lu}",
    "n_odd_words": rf"(?<!\S)(?!{_PLAIN_WORD_PATTERN})\S",
    "n_mark_runs": r"[!?#*$%&|<>=~^]{2,}",
    "n_sentences": r"[.!?](?!\S)",
}


@dataclass(frozen=True)
class QualityRule:
    """A quality metric, defined as a SQL expression over text signals, and its voting thresholds.

    The rule votes BAD outside the ``tolerated`` range and GOOD inside the ``typical`` range. It
    abstains otherwise, including when the metric is null.
    """

    name: str
    measure: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] | None = None

    def vote(self) -> Column:
        value = F.expr(self.measure)
        is_typical = value.between(*self.typical) if self.typical else F.lit(False)
        is_bad = ~value.between(*self.tolerated)
        return F.when(is_bad, BAD).when(is_typical, GOOD).otherwise(ABSTAIN)


# Only rules that detect natural prose can vote GOOD; the absence of one defect is not enough.
RULES = (
    QualityRule("plain_words", "try_divide(n_odd_words, n_words)", (0, 0.3), (0, 0.15)),
    QualityRule(
        "letters", "try_divide(n_non_letters, word_chars)", (0, 0.2), (0, 0.08)
    ),
    QualityRule(
        "stop_words", "try_divide(n_stop_words, n_words)", (0.05, 0.8), (0.15, 0.65)
    ),
    QualityRule(
        "sentences", "try_divide(n_sentences, n_words)", (0.005, 0.4), (0.025, 0.25)
    ),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3, 10)),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.1)),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.3)),
    QualityRule("mark_runs", "try_divide(n_mark_runs, n_words)", (0, 0.1)),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.3)),
    QualityRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.3)),
    QualityRule(
        "vocabulary", "try_divide(n_distinct_words, sqrt(n_words))", (3, math.inf)
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Return per-row quality scores and the label model of rule accuracies used to compute them.

    Each output row has the id, the text signals, the rule ``votes``, ``quality_probability``,
    ``base_failed`` and ``kept``. A text fails the base checks if it has fewer than 50 words or if
    more than half of them are in repeated trigrams. Any other text is kept if its probability is
    at least ``min_probability``, so no single rule has a veto. The model is fitted on all rows
    unless ``model`` is supplied from an earlier run with the same rules.

    Null or empty texts have no words and fail. Long texts are not truncated. Rows are scored
    independently, including duplicate rows and those with null or duplicate ids. Other columns
    are ignored, and empty input produces empty output.
    """
    scores_df, model = _apply_quality_rules(
        docs, rules, min_probability, model, id_col, text_col
    )
    return (
        scores_df.select(F.col("key.id").alias(id_col), *scores_df.columns[1:]),
        model,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    model: LabelModel | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all columns unchanged."""
    scores_df, _ = _apply_quality_rules(
        docs, rules, min_probability, model, id_col, text_col
    )
    return exclude_by_key(
        docs, row_key(id_col, clean_text_col(text_col)), scores_df.where(~F.col("kept"))
    )


def _apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    min_probability: float,
    model: LabelModel | None,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, LabelModel]:
    if model and len(model.accuracies) != len(rules):
        raise ValueError(
            f"The model has {len(model.accuracies)} rules, not {len(rules)}."
        )
    text = clean_text_col(text_col)
    signals_df = materialize(
        _compute_signals(
            docs.select(row_key(id_col, text).alias("key"), text.alias("text"))
        )
    )
    votes_df = signals_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    model = model or fit_label_model(votes_df, F.col("votes"), len(rules))

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    probability = model.probability(F.col("votes"))
    score_cols = {
        "quality_probability": probability,
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= min_probability),
    }
    return votes_df.withColumns(score_cols), model


def _compute_signals(texts_df: DataFrame) -> DataFrame:
    """Compute all signals with per-row expressions, so texts are read once and never shuffled."""
    tokenized_df = texts_df.withColumns(
        {
            "words": _tokenize(F.col("text")),
            "shape": F.regexp_replace("text", r"\p{Ll}+", "a"),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    ).withColumn("phrases", _sorted_trigrams(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("phrases")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        **{
            name: F.regexp_count("shape", F.lit(pattern))
            for name, pattern in _SIGNAL_PATTERNS.items()
        },
    }
    return tokenized_df.select(
        "key", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _tokenize(text: Column) -> Column:
    """Split text on ASCII whitespace. Normalizing to a single delimiter avoids regex matching."""
    for whitespace in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _sorted_trigrams(words: Column) -> Column:
    """Return trigrams as "word1 word2 word3 position", sorted so that duplicates are adjacent."""
    n_windows = F.greatest(F.size(words) - 2, F.lit(0))
    windows = F.arrays_zip(*(F.slice(words, start, n_windows) for start in (1, 2, 3)))

    def format_trigram(window: Column, position: Column) -> Column:
        return F.concat_ws(
            " ", window["0"], window["1"], window["2"], position.cast("string")
        )

    return F.sort_array(F.transform(windows, format_trigram))


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def get_duplicate_positions(left: Column, right: Column) -> Column:
        is_duplicate = F.substring_index(left, " ", 3) == F.substring_index(
            right, " ", 3
        )
        positions = (
            F.substring_index(trigram, " ", -1).cast("int") for trigram in (left, right)
        )
        return F.when(is_duplicate, F.array(*positions))

    duplicate_positions = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), get_duplicate_positions
    )
    starts = F.array_distinct(F.flatten(F.array_compact(duplicate_positions)))
    word_positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(word_positions))
