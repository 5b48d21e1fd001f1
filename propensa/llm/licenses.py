"""Detect license statements using conditional compression.

Text compresses best with a dictionary of similar content. Each template is used as a raw zstandard
dictionary, and only the templates with the highest savings are verified with a word-level diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial
from heapq import nlargest

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from propensa.llm.batches import Batches
from propensa.llm.frames import quoted_col, clean_text_col
from propensa.llm.license_templates import TEMPLATES

# Candidate blocks are anchored on words matching this pattern. Every template must contain a match.
LICENSE_KEYWORD_PATTERN = (
    "licen[cs]|permission|redistribut|distributed|released|reserved|terms"
)

# Words that change what a license allows.
RESTRICTION_WORDS = {
    "not",
    "no",
    "non",
    "never",
    "only",
    "except",
    "commercial",
    "noncommercial",
}
NEGATIONS = {"not", "never", "nor"}

MAX_CANDIDATE_TEMPLATES = 6

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")

_DIFFERENCE_TYPE = pa.struct({"expected": pa.string(), "found": pa.string()})
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saving": pa.float64(),
            "wording": pa.string(),
            "differences": pa.list_(_DIFFERENCE_TYPE),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cue: str = LICENSE_KEYWORD_PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and a ``licenses`` array of findings, ordered by position in the text.

    ``templates`` holds (license name, template text) pairs. Each finding contains the ``license``,
    its ``start`` and ``end`` offsets in code points, the compression ``saving`` relative to that of
    the template itself, and the ``differences`` between expected and found words. ``wording`` is
    "exact", "variant", or "altered" (a number or restriction word differs). Matching ignores case,
    punctuation and line breaks. Templates shorter than 15 words must match exactly.

    Null or empty texts produce no findings, and long texts are not truncated. Rows are scanned
    independently, including duplicate rows and those with null or duplicate ids. Ties go to the
    first template. Other columns are ignored, and empty input produces empty output.
    """
    for name, wording in templates:
        if not any(re.search(cue, word) for word in _tokenize(wording)):
            raise ValueError(
                f"A wording of {name} has no cue word, so it would never be tried."
            )
    text = clean_text_col(text_col)
    # Most texts contain no keyword; null them out in the JVM to avoid sending them to Python.
    candidate_text = F.when(text.rlike(f"(?iu){cue}"), text)
    input_df = docs.select(quoted_col(id_col).alias("id"), candidate_text.alias("text"))
    schema = input_df.select("id").schema.add(
        "licenses", from_arrow_type(_FINDINGS_TYPE)
    )
    findings_df = input_df.mapInArrow(
        partial(_scan_batches, tuple(templates), cue), schema
    )
    return findings_df.withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class _Match:
    """A verified template match, with ``start`` and ``stop`` as word offsets."""

    start: int
    stop: int
    score: int
    differences: list[tuple[list[str], list[str]]]

    def wording(self) -> str:
        for expected, found in self.differences:
            if RESTRICTION_WORDS & {*expected, *found} or any(
                word[0].isdigit() for word in expected
            ):
                return "altered"
        return "variant" if self.differences else "exact"


class _Template:
    def __init__(self, name: str, wording: str, cue: re.Pattern) -> None:
        self.name, self.words = name, _tokenize(wording)
        self._cue_at = next(i for i, word in enumerate(self.words) if cue.search(word))
        self._tolerance = max(0, (len(self.words) - 10) // 5)
        template_bytes = _encode_with_padding(self.words)
        zstd_dict = zstandard.ZstdCompressionDict(
            template_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._plain = zstandard.ZstdCompressor(level=6)
        self._informed = zstandard.ZstdCompressor(level=6, dict_data=zstd_dict)
        self._full_saving = max(1, self._saved_bytes(template_bytes))

    def block(self, keyword_index: int, min_start: int) -> slice:
        """Return the candidate slice, aligning the template's first keyword with ``keyword_index``."""
        start = keyword_index - self._cue_at
        stop = start + len(self.words) + self._tolerance
        return slice(max(min_start, start - self._tolerance), stop)

    def saving(self, words: list[str]) -> float:
        return self._saved_bytes(_encode_with_padding(words)) / self._full_saving

    def confirm(self, words: list[str], block: slice) -> _Match | None:
        block_words = words[block]
        opcodes = SequenceMatcher(
            None, self.words, block_words, autojunk=False
        ).get_opcodes()
        equal_spans = [
            (start, stop) for tag, _, _, start, stop in opcodes if tag == "equal"
        ]
        if not equal_spans:
            return None
        match_start = equal_spans[0][0]
        match_stop = equal_spans[-1][1]
        changes = (
            (
                self.words[low:high],
                block_words[max(start, match_start) : min(stop, match_stop)],
            )
            for tag, low, high, start, stop in opcodes
            if tag != "equal"
        )
        differences = [
            (expected, found) for expected, found in changes if expected or found
        ]
        n_changed = sum(
            max(len(expected), len(found)) for expected, found in differences
        )
        start = block.start + match_start
        if n_changed > self._tolerance or NEGATIONS & set(
            words[max(0, start - 1) : start]
        ):
            return None
        return _Match(
            start,
            block.start + match_stop,
            len(self.words) - 2 * n_changed,
            differences,
        )

    def _saved_bytes(self, data: bytes) -> int:
        return len(self._plain.compress(data)) - len(self._informed.compress(data))


def _scan_batches(
    wordings: Sequence[tuple[str, str]], cue: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    pattern = re.compile(cue)
    templates = [_Template(name, wording, pattern) for name, wording in wordings]
    for batch in batches:
        findings = [
            list(_find_licenses(text.as_py() or "", templates, pattern))
            for text in batch["text"]
        ]
        yield pa.record_batch(
            {"id": batch["id"], "licenses": pa.array(findings, _FINDINGS_TYPE)}
        )


def _find_licenses(
    text: str, templates: list[_Template], cue: re.Pattern
) -> Iterator[dict]:
    words = _tokenize(text)
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    prev_stop = 0
    for i, word in enumerate(words):
        if i < prev_stop or not cue.search(word):
            continue
        savings = {
            template: template.saving(words[template.block(i, prev_stop)])
            for template in templates
        }
        candidates = nlargest(MAX_CANDIDATE_TEMPLATES, templates, key=savings.get)
        matches = {
            template: template.confirm(words, template.block(i, prev_stop))
            for template in candidates
        }
        confirmed = [
            template
            for template, match in matches.items()
            if match and match.start <= i
        ]
        if not confirmed:
            continue
        best_template = max(confirmed, key=lambda template: matches[template].score)
        match = matches[best_template]
        prev_stop = match.stop
        yield {
            "license": best_template.name,
            "start": spans[match.start][0],
            "end": spans[match.stop - 1][1],
            "saving": savings[best_template],
            "wording": match.wording(),
            "differences": [tuple(map(" ".join, pair)) for pair in match.differences],
        }


def _tokenize(text: str) -> list[str]:
    return [
        word.lower().replace("licenc", "licens") for word in _WORD_PATTERN.findall(text)
    ]


def _encode_with_padding(words: list[str]) -> bytes:
    """Encode words with trailing padding, since zstandard skips matching in the final bytes."""
    return f" {' '.join(words)} ".encode() + bytes(range(1, 17))
