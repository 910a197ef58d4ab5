"""Extract a document's candidate tokens, features and edges for the CRF.

A plain word (only lowercase or caseless letters) becomes a CRF node only if there is evidence for
it: it follows a cue, continues an introduced name, or is similar to an anchored token.
"""

import re
from collections import defaultdict
from itertools import compress, pairwise
from typing import NamedTuple

from tillhouse.llm.pii.patterns import KINDS, Span, extract_digits

# Context words that indicate the type of the next value, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra",
    "naming": "name surname signed sincerely heiße appelle llamo",
    "secret": "token secret password passwd apikey key bearer passwort contraseña",
    "phone": "phone telephone tel call mobile fax telefon téléphone teléfono",
    "card": "card visa mastercard amex kreditkarte carte tarjeta",
    "harmless": "version order invoice isbn page commit checksum item",
}
# Words allowed between a cue and its value.
_FILLER_WORDS = frozenset("is ist est es number no nr me us at on".split())
_CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}
# Cues that directly precede a name, and the spellings of them that are also ordinary words.
_NAME_PREFIX_CUES = frozenset(f"{CUES['title']} heiße appelle llamo".split())
_AMBIGUOUS_TITLES = frozenset("miss ms Herr Frau señor señora".split())
# Stop words: rarely names or secrets, but common after a cue or in an email's local part.
COMMON_WORDS = frozenset("""
    a about after all already also always an and any are as be because been before being both but by
    can could did do does for from had has have he her here his how i if in into it its just may
    more must my never not now of often one only or our said same says she should so still than that
    the their them then there they this to too under until usually very was we were what when where
    which while who will with without would you your
    blank case changed correct empty encrypted expired false given hashed incorrect invalid known
    long missing needed none null optional required reset saved sent set short stored str string
    strong taken true unique unknown used valid weak wrong
    admin contact customer desk help info mail office reply sales service support team user
    aber auch auf aus das dem den der die ein eine falsch für hat ich im mit nicht noch oder sehr
    sie und ungültig von war wird zu
    à au avec ce cela dans de des du elle en et il je la le les mais ne ou par pas pour que qui sa
    son sur très trop un une
    al con del el incorrecta las lo los muy o para pero por se su una y
    """.split()).union(_FILLER_WORDS, _CUE_BY_WORD)
# Prefilter: a text with no digit, "@" or cue word contains no evidence of PII.
PII_CANDIDATE_PATTERN = rf"[0-9@]|(?:^|\PL)(?:{'|'.join(_CUE_BY_WORD)})\PL"

EDGE_KINDS = range(6)
NEIGHBOUR, PREVIOUS_MENTION, SAME_AS_ANCHOR, SIMILAR_TO_ANCHOR = EDGE_KINDS[:4]
# Plain words often match an anchor by chance, so their anchor edges have separate weights.
PLAIN_SAME_AS_ANCHOR, PLAIN_SIMILAR_TO_ANCHOR = EDGE_KINDS[4:]

_TOKEN_PATTERN = re.compile(r"[^\W_]++(?:[.@_%+-][^\W_]++)*+")
_NUMBER_PATTERN = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9])*+")
_MENTION_GAP_PATTERN = re.compile(r"[ ()]{1,2}")
_ASSIGNMENT_PATTERN = re.compile(
    r"""["']? *+(?:[:=]|(?:is|ist|est|es)\b:?)[ \t]*+["'`«„“‘]? ?""", re.I
)
_NAME_PART_PATTERN = re.compile(r"[^\W\d_]{3,}")
_DIGITS_TO_NINES = str.maketrans("012345678", "9" * 9)
_MAX_FORMAT_LENGTH = 24


class Mention(NamedTuple):
    """A candidate PII token. It is ``anchored`` if supported by a cue or a pattern match."""

    word: str
    start: int
    end: int
    matched: bool
    anchored: bool
    features: tuple[str, ...]
    plain: bool = False


class _Token(NamedTuple):
    """A token in its original case, with its preceding cue and the ``role`` implied by context."""

    word: str
    start: int
    end: int
    cue: str = ""
    role: str = ""


def introduces_value(cue_word: str, separator: str) -> bool:
    """Return whether a cue and its separator introduce a value, as in "Mrs " or "password is "."""
    if cue_word.lower() in _NAME_PREFIX_CUES:
        return separator in (" ", ". ") and cue_word not in _AMBIGUOUS_TITLES
    return _lookup_cue(cue_word.lower()) in ("naming", "secret") and bool(
        _ASSIGNMENT_PATTERN.fullmatch(separator)
    )


def find_mentions(text: str, matches: list[Span]) -> list[Mention]:
    """Extract candidate PII tokens and features from a text, given its pattern ``matches``."""
    kind_by_offset = bytearray(len(text))
    for kind, start, end in matches:
        kind_by_offset[start:end] = bytes([1 + KINDS.index(kind)]) * (end - start)
    tokens = _find_candidate_tokens(text)
    introduced_words = _find_introduced_words(tokens)
    vocabulary = set(text.split()) - introduced_words.keys()
    mentions, number_format, number_end = [], "", 0
    for token in tokens:
        word, start, end, cue, _ = token
        lowered = word.lower()
        pattern_id = kind_by_offset[start] if all(kind_by_offset[start:end]) else 0
        if _is_lowercase_word(word):
            mentions.append(
                _build_lowercase_mention(token, bool(pattern_id), introduced_words)
            )
            continue
        if start >= number_end:
            number_match = _NUMBER_PATTERN.match(text, start)
            number_end = (
                number_match.end()
                if number_match and number_match.end() >= end
                else start
            )
            number_format = text[start:number_end][:_MAX_FORMAT_LENGTH].translate(
                _DIGITS_TO_NINES
            )
        shape = _word_shape(word)
        is_ordinary_word = word != lowered and (
            lowered in vocabulary or lowered in _CUE_BY_WORD
        )
        features = (
            f"pattern {pattern_id}",
            f"shape {shape}",
            f"layout {number_format}",
            f"cue {cue} before {shape.split()[0]}",
            f"cue {cue} before a number of size {min(len(extract_digits(number_format)) // 7, 2)}",
            f"ordinary {is_ordinary_word}",
            f"opens a sentence {word.istitle() and not cue and _is_sentence_start(text, start)}",
        )
        mentions.append(
            Mention(
                lowered, start, end, bool(pattern_id), bool(pattern_id or cue), features
            )
        )
    mentions += [
        _build_lowercase_mention(
            token, all(kind_by_offset[token.start : token.end]), introduced_words
        )
        for token in _find_lowercase_repeats(text, mentions)
    ]
    return sorted(mentions, key=lambda mention: mention.start)


def are_adjacent(text: str, first: Mention, second: Mention) -> bool:
    """Return whether two mentions are close enough to be part of the same name or number."""
    return bool(_MENTION_GAP_PATTERN.fullmatch(text, first.end, second.start))


def find_edges(text: str, mentions: list[Mention]) -> list[tuple[int, int, int]]:
    """Build chain edges between adjacent mentions and skip edges between similar mentions.

    Each mention links to the previous similar mention and to the first anchored one, at any
    distance. Evidence reaches every repeat in one or two hops while the edge count stays linear.
    """
    edges = []
    is_anchor = _flag_anchors(text, mentions)
    for idx, (first, second) in enumerate(pairwise(mentions)):
        if are_adjacent(text, first, second):
            edges.append((idx, idx + 1, NEIGHBOUR))
    indices_by_key = defaultdict(list)
    for idx, mention in enumerate(mentions):
        for key in _similarity_keys(mention.word):
            indices_by_key[key].append(idx)
    for group in indices_by_key.values():
        anchor = next((idx for idx in group if is_anchor[idx]), None)
        others = [idx for idx in group if idx != anchor]
        edges += [(*pair, PREVIOUS_MENTION) for pair in pairwise(others)]
        for idx in others if anchor is not None else ():
            is_same_word = mentions[idx].word == mentions[anchor].word
            if mentions[idx].plain:
                kind = PLAIN_SAME_AS_ANCHOR if is_same_word else PLAIN_SIMILAR_TO_ANCHOR
            else:
                kind = SAME_AS_ANCHOR if is_same_word else SIMILAR_TO_ANCHOR
            edges.append((anchor, idx, kind))
    return list(dict.fromkeys(edges))


def _flag_anchors(text: str, mentions: list[Mention]) -> list[bool]:
    """Flag mentions that are anchored or directly follow a cue-anchored mention."""
    is_anchor = [mention.anchored for mention in mentions]
    for idx, (first, second) in enumerate(pairwise(mentions), 1):
        is_anchor[idx] |= (
            first.anchored and not first.matched and are_adjacent(text, first, second)
        )
    return is_anchor


def _find_candidate_tokens(text: str) -> list[_Token]:
    """Return all non-plain tokens, plus plain words after a cue or an introduced first name."""
    tokens = []
    cue = ""
    prev_match = None
    in_name = False
    for match in _TOKEN_PATTERN.finditer(text):
        word, lowered = match[0], match[0].lower()
        is_plain = word == lowered and word.isalpha()
        role = ""
        if cue and lowered not in _FILLER_WORDS:
            if introduces_value(prev_match[0], text[prev_match.end() : match.start()]):
                role = cue if is_plain or cue != "secret" else ""
        elif in_name and text[tokens[-1].end : match.start()] == " ":
            # A plain word after a title and one name is usually a verb, not a surname.
            if not is_plain or (
                tokens[-1].role == "naming" and _is_lowercase_word(tokens[-1].word)
            ):
                role = "surname"
        if role or not is_plain or (cue and lowered not in _FILLER_WORDS):
            tokens.append(_Token(word, *match.span(), cue, role))
        in_name = role in ("title", "naming") and lowered not in COMMON_WORDS
        if lowered not in _FILLER_WORDS:
            cue, prev_match = _lookup_cue(lowered), match
    return tokens


def _find_introduced_words(tokens: list[_Token]) -> dict[str, str]:
    """Map words introduced as names or secrets, or as an email's full name, to their PII kind."""
    introduced_words = {}
    for token in tokens:
        if "@" in token.word:
            parts = _NAME_PART_PATTERN.findall(token.word.lower().partition("@")[0])
            if len(parts) > 1 and COMMON_WORDS.isdisjoint(parts):
                introduced_words |= dict.fromkeys(parts, "name")
        elif token.role and token.word.lower() not in COMMON_WORDS:
            introduced_words[token.word.lower()] = (
                "secret" if token.role == "secret" else "name"
            )
    return introduced_words


def _find_lowercase_repeats(text: str, mentions: list[Mention]) -> list[_Token]:
    """Find plain words that match an anchor's similarity key and are not already mentions."""
    anchors = compress(mentions, _flag_anchors(text, mentions))
    keys = {
        key
        for anchor in anchors
        for key in _similarity_keys(anchor.word)
        if key.isalpha()
    }
    if not keys:
        return []
    mention_starts = {mention.start for mention in mentions}
    matches = (match for match in _TOKEN_PATTERN.finditer(text) if match[0] in keys)
    return [
        _Token(match[0], *match.span())
        for match in matches
        if match.start() not in mention_starts
    ]


def _build_lowercase_mention(
    token: _Token, matched: bool, introduced_words: dict[str, str]
) -> Mention:
    """Build a mention for a plain word using context features, since its shape is uninformative."""
    word, start, end, cue, role = token
    is_common = word in COMMON_WORDS
    kind = introduced_words.get(word, "")
    features = (
        "pattern 0",
        "shape plain",
        f"common {is_common}",
        f"cue {cue} before plain, announced {bool(kind)}",
        f"role {role}, common {is_common}",
        f"announced {bool(kind)}",
        f"announced as {kind}",
    )
    anchored = bool(role) or cue in ("title", "naming", "secret")
    return Mention(
        word, start, end, matched, anchored and not is_common, features, plain=True
    )


def _is_lowercase_word(word: str) -> bool:
    return word.isalpha() and word == word.lower()


def _lookup_cue(lowered: str) -> str:
    return _CUE_BY_WORD.get(lowered.rpartition("_")[2], "")


def _is_sentence_start(text: str, start: int) -> bool:
    return start == 0 or text.endswith(("\n", ". ", "! ", "? "), 0, start)


def _word_shape(word: str) -> str:
    if "@" in word:
        return "address"
    if word.isalpha() or not (digits := extract_digits(word)):
        return "title" if word.istitle() else "upper" if word.isupper() else "mixed"
    if _NUMBER_PATTERN.fullmatch(word):
        return f"number {min(len(digits), 20)}"
    return f"code {min(len(word) // 8, 3)}"


def _similarity_keys(word: str) -> list[str]:
    """Return grouping keys: an email's local part and names, a number's suffix, or the word."""
    if "@" in word:
        local_part = word.partition("@")[0]
        return list(
            dict.fromkeys([local_part, *_NAME_PART_PATTERN.findall(local_part)])
        )
    if _NUMBER_PATTERN.fullmatch(word):
        return [extract_digits(word)[-7:]] if len(word) >= 4 else []
    return [word]
