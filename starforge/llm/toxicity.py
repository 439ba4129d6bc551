"""Toxicity scoring based on fuzzy lexicon matches weighted by context."""

import json
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.columns import utf8, with_result_columns
from starforge.llm.lexicon import FuzzyLexicon
from starforge.llm.texts import text_udf

# Words may contain obfuscation characters, as in "id!ot". Quotes and newlines are also tokens.
QUOTATION_MARKS = frozenset('"“”„«»')
TOKEN = re.compile(r'[^\W_]+(?:[*@$!#]+[^\W_]+)*|["“”„«»\n]')

# English, German, French and Spanish cues for reported speech and for addressing the reader.
REPORTING_WORDS = frozenset(
    "said says called calling wrote quoted word term phrase slur insult "
    "sagte nannte schrieb wort begriff dit traité écrit mot terme "
    "dijo llamó escribió palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein bist tu toi vous tú eres usted".split()
)
CONTEXT_TOKENS = 5
QUOTED_WEIGHT = 0.3
REPORTED_WEIGHT = 0.5
SECOND_PERSON_WEIGHT = 1.25

# Defaults for an untrained model: hit strengths at edit distances 0, 1 and 2, and the weights
# of the features produced by `_FeatureExtractor`.
DEFAULT_STRENGTHS = (1.0, 0.9, 0.8)
DEFAULT_WEIGHTS = (-4.0, 4.5, 2.0, 1.0, 1.0, 0.0)
MIN_STRENGTH = 0.2
MAX_CACHED_WORDS = 400_000

FEATURES_SCHEMA = """struct<
    signals: array<double>,
    hits: array<struct<word: string, term: string, edits: int, quoted: boolean, weight: double>>
>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of term strengths by edit distance, plus logistic regression weights.

    ``ordinary`` is an allowlist of words that resemble a term but are not misspellings of it, such
    as "closer".
    """

    strengths: dict[str, list[float]]
    ordinary: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=lambda: list(DEFAULT_WEIGHTS))

    @classmethod
    def from_terms(
        cls, terms: Iterable[str], ordinary: Iterable[str] = ()
    ) -> "ToxicityModel":
        """Build a model with default parameters, without labels. Terms ending in ``*`` are stems."""
        return cls(
            {term.lower(): list(DEFAULT_STRENGTHS) for term in terms}, sorted(ordinary)
        )

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    def evidence(self, text: Column) -> Column:
        """Extract features (``signals``) and lexicon ``hits`` from a non-null binary text column."""
        return text_udf(_FeatureExtractor(self), FEATURES_SCHEMA)(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and its lexicon ``hits``, based only on the text.

    Each word is matched against the lexicon within an edit distance of two. Hits are downweighted
    inside quotation marks or near reported-speech cues, and upweighted near second-person words.
    Runs in a single pass with no shuffle.

    Null or empty text has no hits and scores the same as any clean text. Texts are never truncated,
    identical texts get identical scores, and empty input returns an empty DataFrame.
    """
    features_df = with_result_columns(docs, {"hits": model.evidence(utf8(text_col))})
    logit = sum(
        F.col("hits.signals")[i] * weight for i, weight in enumerate(model.weights)
    )
    return with_result_columns(
        features_df, {"score": 1 / (1 + F.exp(-logit)), "hits": F.col("hits.hits")}
    )


def tokens_of(text: bytes) -> list[str]:
    return TOKEN.findall(text.decode(errors="replace").lower())


class _FeatureExtractor:
    """Extracts features and hits from texts, caching the lexicon lookup for each word."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._ordinary = frozenset(model.ordinary)
        self._seen: set[str] = set()
        self._suspects: dict[str, tuple[str, int, float]] = {}

    @cached_property
    def _lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon(self._model.strengths)

    def __call__(self, texts: list[bytes]) -> Iterator[tuple]:
        for tokens in map(tokens_of, texts):
            hits, context_discount = [], 0.0
            if self._any_suspect(set(tokens)):
                for position, quoted in self._places(tokens):
                    term, edits, strength = self._suspects[tokens[position]]
                    weight = min(
                        strength * _context_weight(tokens, position, quoted), 1.0
                    )
                    hits.append((tokens[position], term, edits, quoted, weight))
                    context_discount += max(strength - weight, 0.0)
            weights = sorted((hit[-1] for hit in hits), reverse=True) + [0.0, 0.0]
            sum_squares = sum(weight * weight for weight in weights)
            density = 100 * sum_squares / (len(tokens) + 100)
            yield [
                1.0,
                *weights[:2],
                *map(math.log1p, (sum_squares, density, context_discount)),
            ], hits

    def _any_suspect(self, words: set[str]) -> bool:
        if len(self._seen) > MAX_CACHED_WORDS:
            self._seen, self._suspects = set(), {}
        for word in words - self._seen:
            self._seen.add(word)
            if match := self._lexicon.match(word):
                edits, term = match
                strength = self._model.strengths[term][edits]
                if strength >= MIN_STRENGTH and word not in self._ordinary:
                    self._suspects[word] = term, edits, strength
        return not self._suspects.keys().isdisjoint(words)

    def _places(self, tokens: list[str]) -> Iterator[tuple[int, bool]]:
        """Yield each hit's position and whether it is inside a quote that closes on the same line."""
        pending = None
        for position, token in enumerate([*tokens, "\n"]):
            if token in QUOTATION_MARKS and pending is None:
                pending = []
            elif token in QUOTATION_MARKS or token == "\n":
                yield from (
                    (hit_position, token != "\n") for hit_position in pending or ()
                )
                pending = None
            elif token in self._suspects and pending is None:
                yield position, False
            elif token in self._suspects:
                pending.append(position)


def _context_weight(tokens: list[str], position: int, quoted: bool) -> float:
    context = tokens[max(position - CONTEXT_TOKENS, 0) : position + CONTEXT_TOKENS + 1]
    if not quoted and not SECOND_PERSON_WORDS.isdisjoint(context):
        return SECOND_PERSON_WEIGHT
    reported = not REPORTING_WORDS.isdisjoint(context)
    return (QUOTED_WEIGHT if quoted else 1.0) * (REPORTED_WEIGHT if reported else 1.0)
