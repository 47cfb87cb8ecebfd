"""Document-level dense feature extraction for the toxicity model."""

import re
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.ragged import RaggedArray, to_python_list, split_words

# Common abusive English terms by category. Plurals in -s also match. Training adds terms learned from the labels.
SEED_LEXICONS = {
    "insult": """
        clown coward creep cretin degenerate dimwit disgusting dumb filth filthy fool freak garbage idiot idiotic
        ignorant imbecile jerk liar loser lowlife moron moronic parasite pathetic pig scum scumbag stupid trash ugly
        useless vermin vile worthless
    """.split(),
    "profanity": """
        arse ass asshole bastard bitch bullshit crap damn dick dickhead fuck fucked fucker fucking piss prick shit
        shitty slut twat wanker whore
    """.split(),
    "threat": "choke exterminate hate kill kys murder punch slaughter stab strangle torture".split(),
}
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves you're u ur du dich dir dein deine tu toi vous tú usted eres
""".split()

# Map leetspeak digits and symbols to letters, and remove separators inserted to obfuscate a word.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-*")
_OBFUSCATION_PATTERN = (
    r"^[$@0-9]\pL\pL|\pL[0-9@$*!]+\pL|^(\pL[._-]){3}|aaa|eee|iii|ooo|uuu"
)
_TRIM_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

PROXIMITY_WINDOW_WORDS = 5
PASSAGE_WORDS = 200

FEATURES = (
    *(f"{lexicon}_density" for lexicon in (*SEED_LEXICONS, "learned")),
    "abuse_density",
    "abuse_words",
    "distinct_abuse_words",
    "most_abuse_in_a_passage",
    "second_person_density",
    "abuse_near_second_person",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_words",
    "words",
)


def seed_words(*kinds: str) -> list[str]:
    """Return the words in the given seed lexicons (all by default), including their plurals."""
    return [
        word + suffix
        for kind in kinds or SEED_LEXICONS
        for word in SEED_LEXICONS[kind]
        for suffix in ("", "s")
    ]


def distinct_forms(texts: pa.Array) -> pa.Array:
    """Return the distinct words in each text, normalised for lexicon matching."""
    words, distinct_words = split_words(texts)
    forms = (
        _normalise_words(distinct_words.view(pa.large_string()))[0]
        .cast(pa.string())
        .dictionary_encode()
    )
    pairs = pc.unique(
        pa.array(words.owners() << 32 | forms.indices.to_numpy()[words.values])
    ).to_numpy()
    offsets = np.searchsorted(pairs >> 32, np.arange(len(words) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), forms.dictionary.take(pairs & 0xFFFFFFFF)
    )


def extract_dense_features(texts: pa.Array, learned_terms: Sequence[str]) -> pa.Array:
    """Return the ``FEATURES`` vector for each text. Densities and rates are fractions of its word count.

    A learned term is either a whole word or a stem followed by ``*``, which matches one or more characters.
    """
    words, distinct_words = split_words(texts)
    raw_words = distinct_words.view(pa.large_string())
    forms, is_obfuscated = _normalise_words(raw_words)
    row_ids, n_texts = words.owners(), len(words)

    def find_positions(word_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(np.asarray(word_mask, bool)[words.values])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids[positions], minlength=n_texts)

    def compute_density(positions: np.ndarray) -> np.ndarray:
        return count_per_text(positions) / np.maximum(words.lengths, 1)

    def pad_positions(positions: np.ndarray) -> np.ndarray:
        """Offset word positions so that no passage window spans two texts."""
        return positions + row_ids[positions] * PASSAGE_WORDS

    def count_in_window(
        anchors: np.ndarray, targets: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        padded_anchors = pad_positions(anchors)
        padded_targets = pad_positions(targets)
        return np.searchsorted(
            padded_targets, padded_anchors + after, side="right"
        ) - np.searchsorted(padded_targets, padded_anchors - before)

    lexicon_hits = [
        find_positions(_match_terms(forms, terms))
        for terms in (*map(seed_words, SEED_LEXICONS), learned_terms)
    ]
    abuse_hits = np.unique(np.concatenate(lexicon_hits))
    second_person_hits = find_positions(_match_terms(forms, SECOND_PERSON_WORDS))
    obfuscation_hits = find_positions(is_obfuscated)
    abuse_form_ids = (
        forms.take(words.values[abuse_hits]).dictionary_encode().indices.to_numpy()
    )
    first_occurrences = np.unique(
        row_ids[abuse_hits] << 32 | abuse_form_ids, return_index=True
    )[1]
    max_passage_hits = np.zeros(n_texts)
    np.maximum.at(
        max_passage_hits,
        row_ids[abuse_hits],
        count_in_window(abuse_hits, abuse_hits, 0, PASSAGE_WORDS - 1),
    )

    columns = [
        *map(compute_density, lexicon_hits),
        compute_density(abuse_hits),
        count_per_text(abuse_hits),
        count_per_text(abuse_hits[first_occurrences]),
        max_passage_hits,
        compute_density(second_person_hits),
        count_per_text(
            abuse_hits[
                count_in_window(
                    abuse_hits,
                    second_person_hits,
                    PROXIMITY_WINDOW_WORDS,
                    PROXIMITY_WINDOW_WORDS,
                )
                > 0
            ]
        ),
        compute_density(
            find_positions(
                pc.and_(
                    pc.utf8_is_upper(raw_words), pc.greater(pc.utf8_length(forms), 1)
                )
            )
        ),
        compute_density(
            find_positions(
                pc.or_(pc.ends_with(raw_words, "!"), pc.ends_with(raw_words, "?"))
            )
        ),
        compute_density(obfuscation_hits),
        count_per_text(np.intersect1d(abuse_hits, obfuscation_hits)),
        words.lengths,
    ]
    return RaggedArray.from_lengths(
        np.column_stack(columns).ravel(), [len(FEATURES)] * n_texts
    ).to_lists()


def _normalise_words(raw_words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lowercase, trim punctuation from and deobfuscate words. Return them with a mask of which were obfuscated."""
    trimmed = pc.utf8_ltrim(
        pc.utf8_rtrim(pc.utf8_lower(raw_words), _TRIM_PUNCTUATION),
        re.sub("[$@]", "", _TRIM_PUNCTUATION),
    )
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1\1+", r"\1", word.translate(_DEOBFUSCATION_TABLE))
        for word in to_python_list(trimmed.filter(is_obfuscated))
    ]
    return (
        pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
        ),
        is_obfuscated,
    )


def _match_terms(forms: pa.Array, terms: Sequence[str]) -> pa.Array:
    is_exact_match = pc.is_in(
        forms, pa.array([term for term in terms if not term.endswith("*")], forms.type)
    )
    stems = "|".join(re.escape(term[:-1]) for term in terms if term.endswith("*"))
    return (
        pc.or_(is_exact_match, pc.match_substring_regex(forms, f"^(?:{stems})."))
        if stems
        else is_exact_match
    )
