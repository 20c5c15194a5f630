"""Tag context-dependent PII, such as names and local phone numbers, with a conditional random field (CRF)."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmart.llm.arrays import Words, get_bytes_and_offsets, hash_strings, mix64
from marketmart.llm.personal_patterns import PII_TYPES, Span, pattern_spans
from marketmart.llm.skip_chain import Graph, SkipChainModel, fit_skip_chain

LABELS = ("other", *PII_TYPES, "name")
PUNCTUATION = "\"'“”‘’«»()[]{}<>.,;:!?¿¡*"
CANDIDATE_PATTERN = r"^\pP*\p{Lu}|[0-9@]"

# A word counts as common if it appears uncapitalized in at least this many training texts.
COMMON_WORD_MIN_DOCS = 5

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class Lexicon:
    """Rules for treating words without a leading capital, a digit or an at sign as PII candidates.

    Such a word must not be a common word (listed in ``ordinary``). It must also follow one of the ``sure_cues``, or one
    of the ``cues`` if the text or script has no capitals. ``every_word`` disables these rules: the CRF labels all words.
    """

    cues: Sequence[str] = ()
    sure_cues: Sequence[str] = ()
    ordinary: Sequence[str] = ()
    every_word: bool = False

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        cues: Sequence[str],
        strong_cues: Sequence[str],
    ) -> "Lexicon":
        """Learn the common words, or enable ``every_word`` if a labelled word with letters fails ``CANDIDATE_PATTERN``."""
        pii_words = [
            word
            for text, spans in examples
            for _, start, end in spans
            for word in text[start:end].split()
        ]
        pii_words = pa.array(pii_words, pa.string())
        if (
            _matches(pii_words, r"\pL") & ~_matches(pii_words, CANDIDATE_PATTERN)
        ).any():
            return cls(every_word=True)
        doc_freqs = Counter(
            term
            for text, _ in examples
            for term in {word.strip(PUNCTUATION) for word in text.split()}
        )
        return cls(
            cues,
            strong_cues,
            sorted(
                term
                for term, count in doc_freqs.items()
                if count >= COMMON_WORD_MIN_DOCS
            ),
        )


class CandidateTokens:
    """The candidate PII tokens in a batch of texts.

    Each word that starts with a capital, contains a digit or an at sign, or is selected by the ``lexicon`` gets a
    ``node`` in the graph. A lowercase repeat shares the node, and so the label, of the first mention unless it is a
    common word ("Dr. May ... it may rain"). All other words are always labelled ``other`` and only provide context.
    """

    def __init__(self, texts: pa.Array, lexicon: Lexicon = Lexicon()) -> None:
        words = Words.of(texts)
        ltrimmed = pc.utf8_ltrim(words.distinct, PUNCTUATION)
        terms = pc.replace_substring_regex(
            pc.utf8_rtrim(ltrimmed, PUNCTUATION), "['’]s$", ""
        )
        lower_hashes = hash_strings(pc.utf8_lower(words.distinct))
        term_hashes = hash_strings(
            pc.replace_substring_regex(pc.utf8_lower(terms), r"[-.()/+]", "")
        )[words.index]
        entity_keys = term_hashes + mix64(words.owner.astype(np.uint64))

        has_node = (_matches(words.distinct, CANDIDATE_PATTERN) | lexicon.every_word)[
            words.index
        ]
        is_common = pc.is_in(terms, pa.array(lexicon.ordinary, pa.string())).to_numpy(
            zero_copy_only=False
        )
        is_rare = ~has_node & (_matches(terms, r"^\pL") & ~is_common)[words.index]
        is_caseless = (
            _matches(terms, r"^\p{Lo}")[words.index]
            | ~_matches(texts, r"\p{Lu}")[words.owner]
        )
        is_cued = is_rare & (
            _follows_cue(words, lower_hashes, lexicon.sure_cues)
            | is_caseless & _follows_cue(words, lower_hashes, lexicon.cues)
        )
        has_node |= is_cued
        node_positions = np.flatnonzero(has_node)
        unique_keys, first_nodes, key_idx = np.unique(
            entity_keys[node_positions], return_index=True, return_inverse=True
        )
        positions = np.flatnonzero(
            has_node
            | is_rare
            & pc.is_in(entity_keys, pa.array(unique_keys)).to_numpy(
                zero_copy_only=False
            )
        )
        self.has_node, vocab_idx = has_node[positions], words.index[positions]
        self.node = np.where(
            self.has_node,
            np.cumsum(self.has_node) - 1,
            first_nodes[unique_keys.searchsorted(entity_keys[positions])],
        )
        word_len, ltrimmed_len, term_len = (
            pc.utf8_length(strings).to_numpy()[vocab_idx]
            for strings in (words.distinct, ltrimmed, terms)
        )

        data, offsets = get_bytes_and_offsets(texts)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        self._text_start = offsets - np.searchsorted(continuation_offsets, offsets)
        self.owner = words.owner[positions]
        self.start = (
            words.start[positions]
            - np.searchsorted(continuation_offsets, words.start[positions])
            + word_len
            - ltrimmed_len
        )
        self.end = self.start + term_len

        self.patterns: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_idx in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
            self.patterns[text_idx] = pattern_spans(texts[text_idx].as_py())
        self.pattern_labels = self.labels(self.patterns)

        # Add a chain edge between adjacent tokens unless punctuation or a line break separates them.
        is_adjacent = (
            (np.diff(positions) == 1)
            & (np.diff(self.owner) == 0)
            & (ltrimmed_len == term_len)[:-1]
        )
        left = np.flatnonzero(
            is_adjacent & (data[words.start[positions[1:]] - 1] == ord(" "))
        )
        self.chain = np.stack([left, left + 1])

        # A word selected by a cue gets the shape of a capitalized word.
        node_vocab, vocab_idx = np.unique(
            words.index[node_positions], return_inverse=True
        )
        node_shapes = np.where(
            is_cued[node_positions],
            _hash_word_shapes(pa.array(["Aa"])),
            _hash_word_shapes(terms.take(node_vocab))[vocab_idx],
        )
        features = _extract_features(
            words,
            lower_hashes,
            node_positions,
            term_hashes[node_positions],
            node_shapes,
            self.pattern_labels[self.has_node],
        )
        self.graph = Graph(
            features,
            self.node[self.chain[:, self.has_node[self.chain].all(axis=0)]],
            first_nodes[key_idx],
        )

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert per-text spans to per-token labels."""
        labels = np.zeros(len(self.start), np.int64)
        for text_start, text_spans in zip(self._text_start.tolist(), spans):
            for kind, start, end in text_spans:
                first = self.end.searchsorted(text_start + start, "right")
                stop = self.start.searchsorted(text_start + end)
                labels[first:stop] = LABELS.index(kind)
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert per-token labels to per-text spans, merging chained tokens that have the same label."""
        spans: list[list[Span]] = [[] for _ in self.patterns]
        left, right = self.chain
        continuation_tokens = set(
            right[(labels[left] == labels[right]) & (labels[right] > 0)].tolist()
        )
        for token in np.flatnonzero(labels).tolist():
            text_spans = spans[self.owner[token]]
            text_start = self._text_start[self.owner[token]]
            start = (
                text_spans.pop().start
                if token in continuation_tokens
                else int(self.start[token] - text_start)
            )
            text_spans.append(
                Span(LABELS[labels[token]], start, int(self.end[token] - text_start))
            )
        return spans


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and the minimum probability required to accept its label for a token."""

    model: SkipChainModel
    min_probability: float = 0.8
    lexicon: Lexicon = Lexicon()

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        cues: Sequence[str] = (),
        strong_cues: Sequence[str] = (),
    ) -> "Tagger":
        """Train on fully labelled texts. See ``Lexicon`` for ``cues`` and ``strong_cues`` (its ``sure_cues``)."""
        lexicon = Lexicon.fit(examples, cues, strong_cues)
        tokens = CandidateTokens(
            pa.array([text for text, _ in examples], pa.string()), lexicon
        )
        labels = tokens.labels([spans for _, spans in examples])[tokens.has_node]
        return cls(fit_skip_chain(tokens.graph, labels, len(LABELS)), lexicon=lexicon)

    def tag(self, texts: pa.Array) -> list[tuple[list[Span], list[Span]]]:
        """Return, for each text, the regex-matched spans and the additional spans the CRF predicts outside them."""
        tokens = CandidateTokens(texts, self.lexicon)
        marginals = self.model.marginals(tokens.graph)[tokens.node]
        is_accepted = (marginals.max(axis=1) >= self.min_probability) & (
            tokens.pattern_labels == 0
        )
        return list(
            zip(
                tokens.patterns,
                tokens.spans(marginals.argmax(axis=1) * is_accepted),
                strict=True,
            )
        )


def _matches(values: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)


def _follows_cue(
    words: Words, lower_hashes: np.ndarray, cues: Sequence[str]
) -> np.ndarray:
    """Return a mask of the words that directly follow a cue (case-insensitive) within the same text."""
    word_hashes = lower_hashes[words.index]
    mask = np.zeros(len(words.index), bool)
    for cue in cues:
        cue_hashes = hash_strings(pa.array(cue.lower().split()))
        starts = np.flatnonzero(word_hashes[: -len(cue_hashes)] == cue_hashes[0])
        for offset, cue_hash in enumerate(cue_hashes):
            starts = starts[word_hashes[starts + offset] == cue_hash]
        mask[
            starts[words.owner[starts] == words.owner[starts + len(cue_hashes)]]
            + len(cue_hashes)
        ] = True
    return mask


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape (upper, lower and caseless runs, digits) and whether it matches a PII regex by itself."""
    matches_pattern = np.zeros(len(words), np.uint64)
    for word_idx in np.flatnonzero(pc.match_substring_regex(words, "[0-9-]{13}")):
        matches_pattern[word_idx] = bool(pattern_spans(words[word_idx].as_py()))
    for pattern, symbol in (
        (r"\p{Ll}+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{Lo}[\p{Lo}\p{Lm}\pM]*", "x"),
        ("[0-9]", "9"),
    ):
        words = pc.replace_substring_regex(words, pattern, symbol)
    return hash_strings(words) + matches_pattern


def _extract_features(
    words: Words,
    lower_hashes: np.ndarray,
    positions: np.ndarray,
    term_hashes: np.ndarray,
    node_shapes: np.ndarray,
    pattern_labels: np.ndarray,
) -> np.ndarray:
    word_shapes = np.zeros(len(words.index), np.uint64)
    word_shapes[positions] = node_shapes

    def get_previous_word_hashes(distance: int) -> np.ndarray:
        prev_positions = np.maximum(positions - distance, 0)
        return lower_hashes[words.index[prev_positions]] * (
            (positions >= distance)
            & (words.owner[prev_positions] == words.owner[positions])
        )

    prev_words = get_previous_word_hashes(1)
    prev2_words = get_previous_word_hashes(2)
    pattern_feature = pattern_labels.astype(np.uint64)
    prev_shapes = word_shapes[positions - 1] * (prev_words > 0)
    columns = [
        pattern_feature,
        term_hashes,
        mix64(node_shapes) + pattern_feature,
        mix64(prev_words) + node_shapes,
        mix64(mix64(prev2_words) + prev_words) + node_shapes,
        mix64(mix64(prev2_words * (prev_shapes > 0)) + prev_shapes) + node_shapes,
    ]
    return np.column_stack(
        [mix64(mix64(column) + np.uint64(i + 1)) for i, column in enumerate(columns)]
    )
