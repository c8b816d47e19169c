"""Feature extraction and graph construction for the skip-chain CRF.

Nodes are tokens, and chain edges connect adjacent tokens. Skip edges connect each token to the nearest matching token
on either side that has direct evidence (a cue or a rule match), at any distance within the document. Tokens match if
they are equal ignoring case and punctuation; numbers also match if their last seven digits are equal. A lowercase or
caseless word is a node only if it, or a matching token in the same text, follows a cue. Other such words cannot be
distinguished from ordinary prose, so they are excluded and only contribute through their neighbours' features.
"""

import math
import unicodedata
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import Ragged, mix64, sizes_to_offsets, true_spans
from footfall.llm.pii.crf import Graph
from footfall.llm.pii.rules import (
    PII_TYPES,
    RULE_PII_TYPES,
    Span,
    is_valid_match,
    rule_spans,
)
from footfall.llm.text import to_code_points, hash_spans

# Cue words that signal PII, fillers that may separate a cue from its value, and generic addressees that are not names.
CUES = {
    "title": "mr mrs ms dr prof herr frau mme mlle monsieur madame señor señora sr sra",
    "name": "dear name regards sincerely signed nom nombre",
    "phone": "phone tel telephone mobile fax call telefon téléphone teléfono",
    "card": "card visa mastercard amex kreditkarte carte tarjeta",
    "secret": "token key secret password passwd apikey accesstoken passwort contraseña",
    "filler": "is ist est es number no me at on",
    "nobody": "sir madam customer team all colleagues friends",
}
Cue = IntEnum("Cue", ["none", *CUES], start=0)
# Weak cues are usually followed by ordinary prose. Copulas are the fillers that equate a cue with its value.
WEAK_CUES = "ms herr frau monsieur madame señor señora dear regards sincerely signed token key secret"
COPULAS = "is ist est es"
# Stop words that, when lowercase, just continue the sentence after a cue or a name.
COMMON_WORDS = """a about after again all also an and are as asked at be because been before but by can correct could
    did do does empty for from had has have he her here his i if in incorrect invalid is it its missing must my no not
    now of on or our required said says she should so that the their then there they this to today told too unknown
    very was we were when which who will with would wrong you your aber auf aus das dem den der die ein eine er falsch
    für hat ich im ist mit nicht oder sie und von war wird zu au avec dans de des du elle en est et il je la le les ne
    ou pas pour que qui sur un une con del el es las los o para pero por se su una y yo"""
# The separator between a cue and the cued word: a single space, a colon or equals sign, a copula, or anything else.
Link = IntEnum("Link", "space sign copula other", start=0)
LEADS = (len(Cue), 2, len(Link))
FORMS = "lower capitalised capitals address code long_code plus bracketed dotted dashed short medium long card"
Form = IntEnum("Form", FORMS, start=0)
# Chain edges are typed by separator: a single space, a sentence boundary, or anything else. The last two types are skip
# edges: `lowered` edges go from a non-lowercase token to a lowercase one, e.g. from "Brown" to "brown".
Edge = IntEnum("Edge", "space stop other skip lowered", start=0)

LOWER, UPPER, DIGIT, AT, DOT, DASH, PLUS, BRACKET = (1 << bit for bit in range(8))
SYMBOL_FLAGS = {
    "@": AT,
    ".": DOT,
    "-": DASH,
    "_": DASH,
    "/": DASH,
    "+": PLUS,
    "(": BRACKET,
    ")": BRACKET,
}
NUMBER_ENDING = 7
MOST_DIGITS = 20
LONGEST_NAME = 3

# Each template crosses a token's shape with one of: its cue and the gap after it, its own cue role, the rule that
# matches it, a number's digit count, the shapes of its space-separated neighbours, a word's cue context (the cue,
# whether it is weak, and the link), whether it is a common word, and whether it also occurs in lowercase in its text.
FEATURE_TEMPLATES = (
    (len(Cue), len(Edge)),
    (len(Cue),),
    (len(RULE_PII_TYPES) + 1,),
    (MOST_DIGITS + 1,),
    (len(Form), len(Form)),
)
FEATURE_TEMPLATES += ((math.prod(LEADS),), (2,), (2,))
TEMPLATE_OFFSETS = sizes_to_offsets(
    [len(Form) * math.prod(shape) for shape in FEATURE_TEMPLATES]
)
FEATURES = int(TEMPLATE_OFFSETS[-1])
LABELS = len(PII_TYPES) + 1


def _char_flags(character: str) -> int:
    if character.isalpha() or unicodedata.category(character) in ("Mn", "Mc"):
        return UPPER if character.isupper() else LOWER
    return DIGIT if "0" <= character <= "9" else SYMBOL_FLAGS.get(character, 0)


# Lookup tables for the Basic Multilingual Plane: each character's flags and the low byte of its lowercase form.
CHAR_FLAGS = np.array(
    [_char_flags(chr(code_point)) for code_point in range(2**16)], np.uint8
)
CASEFOLD_TABLE = np.array(
    [ord(chr(code_point).lower()[0]) % 256 for code_point in range(2**16)], np.uint8
)


def _hash_words(words: list[str]) -> pa.Array:
    code_points = to_code_points(words, "")
    return pa.array(
        hash_spans(
            CASEFOLD_TABLE[code_points.values],
            code_points.offsets[:-1],
            code_points.offsets[1:],
        )
    )


def _build_cue_table() -> tuple[pa.Array, pa.Array]:
    roles = {
        word: Cue[role].value for role, words in CUES.items() for word in words.split()
    }
    return _hash_words(list(roles)), pa.array(roles.values(), pa.uint8())


CUE_HASHES, CUE_ROLES = _build_cue_table()
LOOSE_HASHES, COPULA_HASHES, COMMON_HASHES = (
    _hash_words(words.split()) for words in (WEAK_CUES, COPULAS, COMMON_WORDS)
)


@dataclass(frozen=True)
class FeatureBatch:
    """Features of a batch: rule spans per text, the CRF graph, and each node's text index, offsets and rule label."""

    rule_spans: list[list[Span]]
    graph: Graph
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rules: np.ndarray


class Tokens:
    """A tokenised batch of texts. A token is an alphanumeric run, including any connecting punctuation.

    `owners`, `keys` and `roles` have one entry per token. The other arrays are aligned with `nodes`: tokens that are
    not plain lowercase words, tokens that follow a cue, and tokens that match a cued token in the same text.
    """

    def __init__(self, texts: list[str]):
        code_points = to_code_points(texts, "\n")
        flags = CHAR_FLAGS.take(code_points.values, mode="clip")
        self.signs_by_text = np.bitwise_or.reduceat(
            flags, code_points.offsets[:-1]
        ).tolist()
        is_alnum = flags & (LOWER | UPPER | DIGIT) > 0
        starts, ends = true_spans(
            is_alnum | _find_token_connectors(code_points.values, flags, is_alnum)
        )
        token_flags = np.bitwise_or.reduceat(
            flags, np.column_stack([starts, ends]).ravel()
        )[::2]
        casefolded = Ragged(
            CASEFOLD_TABLE.take(code_points.values[is_alnum], mode="clip"),
            sizes_to_offsets(np.add.reduceat(is_alnum, starts)),
        )

        self.owners = Ragged(
            starts, np.searchsorted(starts, code_points.offsets)
        ).owners
        self.keys = hash_spans(
            casefolded.values, casefolded.offsets[:-1], casefolded.offsets[1:]
        )
        self.roles = (
            CUE_ROLES.take(pc.index_in(self.keys, CUE_HASHES)).fill_null(0).to_numpy()
        )
        is_lower = token_flags & (UPPER | DIGIT | AT) == 0
        is_common = is_lower & (
            _is_in(self.keys, COMMON_HASHES) | (self.roles >= Cue.filler)
        )
        gaps = _classify_gaps(code_points.values, np.append(0, ends)[:-1], starts)

        cued_indices, cue_words = _find_cued_tokens(self)
        cues, cue_contexts = np.zeros((2, len(starts)), np.int64)
        cues[cued_indices] = self.roles[cue_words]
        delimiter_offsets = np.flatnonzero(
            (code_points.values == ord(":")) | (code_points.values == ord("="))
        )
        link_conditions = {
            Link.space: (cued_indices == cue_words + 1)
            & (gaps[cued_indices] == Edge.space),
            Link.sign: np.searchsorted(delimiter_offsets, starts[cued_indices])
            > np.searchsorted(delimiter_offsets, ends[cued_indices - 1]),
            Link.copula: _is_in(self.keys[cued_indices - 1], COPULA_HASHES)
            & (gaps[cued_indices] != Edge.stop),
        }
        is_weak_cue = _is_in(self.keys[cue_words], LOOSE_HASHES)
        link_types = np.select(
            [*link_conditions.values()], [*link_conditions], Link.other
        )
        cue_contexts[cued_indices] = (
            np.ravel_multi_index((cues[cued_indices], is_weak_cue, link_types), LEADS)
            * ~is_common[cued_indices]
        )
        # Subsequent words of a lowercase name inherit the cue context of its first word.
        continuation_indices = (
            np.flatnonzero(
                is_lower[:-1]
                & (is_lower & ~is_common & (gaps == Edge.space) & (cues == Cue.none))[
                    1:
                ]
            )
            + 1
        )
        name_indices = cued_indices[
            (cues[cued_indices] <= Cue.name) & ~is_common[cued_indices]
        ]
        for _ in range(LONGEST_NAME - 1):
            name_indices = (
                name_indices[np.isin(name_indices + 1, continuation_indices)] + 1
            )
            cue_contexts[name_indices] = cue_contexts[name_indices - 1]

        mention_keys = self.mentions()
        is_cued = (cues > Cue.none) & (self.roles != Cue.filler)
        self.nodes = nodes = np.flatnonzero(
            ~is_lower | is_cued | _is_in(mention_keys, mention_keys[cue_contexts > 0])
        )
        self.cues = cues[nodes]
        self.leads = cue_contexts[nodes]
        self.common = is_common[nodes]
        self.gaps = gaps[nodes]
        self.also_lower = ~is_lower[nodes] & _is_in(
            mention_keys[nodes], mention_keys[nodes[is_lower[nodes]]]
        )
        self.texts = self.owners[nodes]
        self.lengths = casefolded.sizes[nodes]
        self.starts, self.ends = (
            bound[nodes] - code_points.offsets[self.texts] for bound in (starts, ends)
        )
        digit_offsets = np.flatnonzero(flags == DIGIT)
        self.digits = np.searchsorted(digit_offsets, ends[nodes]) - np.searchsorted(
            digit_offsets, starts[nodes]
        )
        self.forms = _classify_token_shapes(
            token_flags[nodes], self.digits, self.lengths
        )

        numeric_nodes = np.flatnonzero(
            (self.digits >= NUMBER_ENDING) & (self.digits == self.lengths)
        )
        number_ends = casefolded.offsets[nodes[numeric_nodes] + 1]
        self.keys[nodes[numeric_nodes]] = hash_spans(
            casefolded.values, number_ends - NUMBER_ENDING, number_ends
        )
        for node in numeric_nodes:
            if is_valid_match(
                "card", texts[self.texts[node]][self.starts[node] : self.ends[node]]
            ):
                self.forms[node] = Form.card

    def mentions(self) -> np.ndarray:
        """Return a key per token that is shared only by matching tokens in the same text."""
        return self.keys + mix64(self.owners.view(np.uint64))


def read(texts: list[str]) -> FeatureBatch:
    """Apply the rules to the texts and build a single CRF graph with no edges between different texts."""
    tokens = Tokens(texts)
    matches = [
        rule_spans(text, _get_candidate_pii_types(text_flags))
        for text, text_flags in zip(texts, tokens.signs_by_text)
    ]
    rule_labels = label_nodes_from_spans(
        tokens.texts, tokens.starts, tokens.ends, matches
    )
    forms = tokens.forms
    gaps = tokens.gaps
    cues = tokens.cues

    chain_targets = (
        np.flatnonzero((np.diff(tokens.nodes) == 1) & (np.diff(tokens.texts) == 0)) + 1
    )
    space_targets = chain_targets[gaps[chain_targets] == Edge.space]
    prev_forms = np.zeros_like(forms)
    next_forms = np.zeros_like(forms)
    prev_forms[space_targets], next_forms[space_targets - 1] = (
        forms[space_targets - 1],
        forms[space_targets],
    )
    digit_counts = np.minimum(tokens.digits, MOST_DIGITS)
    roles = tokens.roles[tokens.nodes]
    template_values = (
        (cues, gaps * (cues > 0)),
        (roles,),
        (rule_labels,),
        (digit_counts * (forms >= Form.plus),),
        (prev_forms, next_forms),
    )
    template_values += (
        (tokens.leads * (digit_counts == 0),),
        (tokens.common,),
        (tokens.also_lower,),
    )
    features = [
        offset + np.ravel_multi_index((forms, *values), (len(Form), *shape))
        for offset, shape, values in zip(
            TEMPLATE_OFFSETS, FEATURE_TEMPLATES, template_values
        )
    ]

    is_cued = np.where(
        digit_counts > 0,
        cues > Cue.name,
        (tokens.leads > 0) & ~np.isin(cues, [Cue.phone, Cue.card]),
    )
    for _ in range(LONGEST_NAME - 1):
        is_cued[space_targets] |= is_cued[space_targets - 1]
    is_distinctive = (tokens.lengths >= np.where(digit_counts > 0, 4, 2)) & (
        roles == Cue.none
    )
    skip_edges = _build_skip_edges(
        tokens, is_distinctive & (is_cued | (rule_labels > 0))
    )
    # Average the messages from a token's other mentions so that many repeats cannot outweigh its own evidence.
    message_weights = np.append(
        np.ones(len(chain_targets)), 1 / np.bincount(skip_edges[0])[skip_edges[0]]
    )
    graph = Graph(
        np.vstack(features),
        np.hstack(
            [
                np.vstack([chain_targets - 1, chain_targets, gaps[chain_targets]]),
                skip_edges,
            ]
        ),
        message_weights,
    )
    return FeatureBatch(
        matches, graph, tokens.texts, tokens.starts, tokens.ends, rule_labels
    )


def label_nodes_from_spans(
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    spans: list[list[Span]],
) -> np.ndarray:
    """Label each node with the 1-based PII type of an overlapping span, or 0. Earlier spans take precedence."""
    labels = np.zeros(len(text_indices), np.int64)
    bounds = np.searchsorted(text_indices, np.arange(len(spans) + 1))
    for lo, hi, text_spans in zip(bounds, bounds[1:], spans):
        for pii_type, start, end in reversed(text_spans):
            overlap_range = np.searchsorted(
                ends[lo:hi], start, side="right"
            ), np.searchsorted(starts[lo:hi], end)
            labels[lo:hi][slice(*overlap_range)] = PII_TYPES.index(pii_type) + 1
    return labels


def _get_candidate_pii_types(text_flags: int) -> list[str]:
    required_flags = {"email": AT, "ip": DIGIT, "card": DIGIT, "phone": PLUS}
    return [
        pii_type for pii_type in RULE_PII_TYPES if text_flags & required_flags[pii_type]
    ]


def _find_token_connectors(
    code_points: np.ndarray, flags: np.ndarray, is_alnum: np.ndarray
) -> np.ndarray:
    """Return a mask of in-token punctuation: symbols between alphanumerics, or that open or close a number."""
    symbol_offsets = np.flatnonzero(flags >= AT)
    is_connector = np.zeros(len(flags), bool)
    is_infix = (
        (flags[symbol_offsets] != BRACKET)
        & is_alnum[symbol_offsets - 1]
        & is_alnum[symbol_offsets + 1]
    )
    is_prefix = np.isin(code_points[symbol_offsets], [ord("+"), ord("(")]) & (
        flags[symbol_offsets + 1] == DIGIT
    )
    is_suffix = (code_points[symbol_offsets] == ord(")")) & (
        flags[symbol_offsets - 1] == DIGIT
    )
    is_connector[symbol_offsets] = is_infix | is_prefix | is_suffix
    return is_connector


def _classify_token_shapes(
    flags: np.ndarray, digit_counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the first matching `Form` for each token."""
    has_letters = flags & (LOWER | UPPER) > 0
    conditions = {
        Form.lower: flags & (UPPER | DIGIT | AT) == 0,
        Form.address: flags & AT > 0,
        Form.capitalised: (digit_counts == 0) & (flags & LOWER > 0),
        Form.capitals: digit_counts == 0,
        Form.long_code: has_letters & (lengths >= 8),
        Form.code: has_letters,
        Form.plus: flags & PLUS > 0,
        Form.bracketed: flags & BRACKET > 0,
        Form.dotted: flags & DOT > 0,
        Form.dashed: flags & DASH > 0,
        Form.short: digit_counts <= 2,
        Form.medium: digit_counts <= 6,
    }
    return np.select(list(conditions.values()), list(conditions), Form.long)


def _classify_gaps(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    is_space = (ends - starts == 1) & (code_points[starts] == ord(" "))
    is_sentence_end = np.isin(code_points[starts], [ord(char) for char in ".!?|"])
    return np.select([is_space, is_sentence_end], [Edge.space, Edge.stop], Edge.other)


def _is_in(keys: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _find_cued_tokens(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens that follow a cue in the same text (allowing two fillers), and of their cues."""
    cue_words = np.flatnonzero((tokens.roles > Cue.none) & (tokens.roles < Cue.filler))
    index_pairs = []
    for distance in (1, 2, 3):
        cue_words = cue_words[cue_words + distance < len(tokens.roles)]
        cue_words = cue_words[
            tokens.owners[cue_words + distance] == tokens.owners[cue_words]
        ]
        index_pairs.append([cue_words + distance, cue_words])
        cue_words = cue_words[tokens.roles[cue_words + distance] == Cue.filler]
    return tuple(np.hstack(index_pairs))


def _build_skip_edges(tokens: Tokens, has_evidence: np.ndarray) -> np.ndarray:
    """Build skip edges from nodes with direct evidence to the matching mentions before and after them."""
    mention_keys = tokens.mentions()[tokens.nodes]
    is_lower = tokens.forms == Form.lower
    nodes = np.flatnonzero(_is_in(mention_keys, mention_keys[has_evidence]))
    nodes = nodes[np.argsort(mention_keys[nodes], kind="stable")]
    edges = []
    for ordered_nodes in (nodes, nodes[::-1]):
        last_evidence = np.maximum.accumulate(
            np.where(has_evidence[ordered_nodes], np.arange(len(ordered_nodes)), -1)
        )[:-1]
        sources = ordered_nodes[last_evidence]
        targets = ordered_nodes[1:]
        is_match = (last_evidence >= 0) & (
            mention_keys[sources] == mention_keys[targets]
        )
        edge_types = np.where(
            is_lower[targets] & ~is_lower[sources], Edge.lowered, Edge.skip
        )
        edges.append(np.vstack([sources, targets, edge_types])[:, is_match])
    return np.hstack(edges)
