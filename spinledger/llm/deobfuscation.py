"""Restore obfuscated words with a noisy channel model.

Each input character has one or more candidate readings: itself, a letter it imitates, a word break,
or a deletion (when it only repeats a letter or spaces out a word). The readings form a lattice, and
Viterbi decoding finds the path with the lowest combined channel and ``CharModel`` cost. All
ambiguous words in a chunk are decoded as one batch, and each distinct word is decoded only once.
Adjacent words are decoded again as one run wherever joining them could give the lowest-cost path.
"""

import unicodedata
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinledger.llm.batches import (
    MemoCache,
    EncodedWords,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    iter_text_chunks,
    utf8_bytes,
)
from spinledger.llm.char_model import (
    CONTEXT_BITS,
    ORDER,
    WORD_END,
    CharModel,
    advance_contexts,
    is_full_context,
    unpack_contexts,
    quantise_costs,
    encode_letter,
)
from spinledger.llm.viterbi import Lattice, best_path, hypotheses_after

# Leetspeak: the letters that a digit or symbol may stand for.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}
# Cyrillic and Greek letters mapped to their Latin lookalikes.
HOMOGLYPHS = dict(zip("аеіјкморстухѕαεικνορτυ", "aeijkmopctyxsaeikvoptu"))
WILDCARD = "*"

# Channel model: the cost of each kind of obfuscation, as a negative log probability.
_SUBSTITUTION_COST = 2.0
_MASKED_VOWEL_COST = 2.5
_DIGIT_IN_WORD_COST = 6.0
_ADJACENT_SYMBOL_COSTS = {
    "@": 4.5,
    "$": 4.5,
    "€": 4.5,
    "|": 3.0,
    "+": 3.0,
    "!": 1.5,
    "(": 1.5,
}
_STRAY_SEPARATOR_COST = 4.0
_SPACED_LETTER_COST = 0.2
_SPACED_WORD_BREAK_COST = 0.7
_DOUBLED_LETTER_COST = 6.0
_ELONGATION_COST = 0.7

# A lattice uses about 100 bytes per character, so it is built in small batches of words.
_LATTICE_BYTES = 1 << 18
# A word index and a context are packed into a single 64-bit integer.
_LATTICE_WORDS = 1 << (64 - CONTEXT_BITS)
# Sized so that the arrays for one block fit in the CPU cache.
_WORDS_PER_BLOCK = 1 << 16
_CACHE_BYTES = 6 << 20
# At the end of a word, these can only be read as a word break.
_TRAILING_PUNCTUATION = ".,;:?"


class _BoundaryStates:
    """Start states of word heads or end states of word tails, stored in flat arrays.

    Head or tail ``i`` has ``counts[i]`` states starting at offset ``firsts[i]``. ``is_single``
    indicates whether the character at that boundary is an isolated letter.
    """

    def __init__(self, boundaries: pa.StructArray):
        state_lists, is_single = boundaries.flatten()
        offsets = state_lists.offsets.to_numpy().astype(np.intp)
        self.firsts = offsets[:-1]
        self.counts = np.diff(offsets)
        self.is_single = is_single.to_numpy(zero_copy_only=False)
        self.contexts, self.costs = (
            field.to_numpy() for field in state_lists.values.flatten()
        )

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand head or tail ids to their states, returning (index into ``ids``, state index)."""
        offsets = self.firsts.take(ids)
        counts = self.counts.take(ids)
        single = np.flatnonzero(counts == 1)
        multiple = np.flatnonzero(counts > 1)
        parents = np.append(single, multiple.repeat(counts[multiple]))
        return parents, np.append(
            offsets.take(single), concat_ranges(offsets[multiple], counts[multiple])
        )


class _PrefixStates(_BoundaryStates):
    """Start states of word heads. Every head has at least one."""

    def __init__(self, boundaries: pa.StructArray):
        super().__init__(boundaries)
        self.spelled = unpack_contexts(self.contexts)
        self.may_be_short = np.logical_or.reduceat(
            ~is_full_context(self.contexts), self.firsts
        )
        self.dearest = np.maximum.reduceat(self.costs, self.firsts)


class Restorer:
    """Decodes texts into their most likely plain words, lowercased and joined by single spaces."""

    def __init__(self, model: CharModel):
        self._model = model
        self._decoded = MemoCache(partial(_map_slices, self._decode), _CACHE_BYTES)
        self._heads, self._tails = (
            MemoCache(
                partial(_map_slices, partial(self._study, is_head=is_head)),
                _CACHE_BYTES,
            )
            for is_head in (True, False)
        )

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        """Return the deobfuscated form of each text."""
        input_words = split_words(texts)
        input_words = input_words._replace(
            distinct=_normalize_spans(input_words.distinct)
        )
        heads, tails, n_unambiguous = _split_heads_and_tails(input_words.distinct)
        stripped = pc.ascii_rtrim(input_words.distinct, _TRAILING_PUNCTUATION)
        is_ambiguous = pc.less(n_unambiguous, pc.utf8_length(stripped))
        decoded_words = pc.replace_with_mask(
            stripped, is_ambiguous, self._decoded(stripped.filter(is_ambiguous))
        )

        runs, codes, offsets = _merge_word_runs(
            input_words, self._open_spaces(input_words, heads, tails)
        )
        restored = pa.concat_arrays([decoded_words, _map_slices(self._decode, runs)])
        is_nonempty = (pc.binary_length(restored).to_numpy() > 0)[codes]
        words = to_list_array(
            restored.take(codes[is_nonempty]), lengths_to_offsets(is_nonempty)[offsets]
        )
        return pc.binary_join(words, " ")

    def decode(self, spans: pa.StringArray) -> pa.StringArray:
        """Decode each word or run of fragments, of any length, to its best lattice path."""
        return _map_slices(self._decode, _normalize_spans(spans))

    def _decode(self, spans: pa.StringArray) -> pa.StringArray:
        lattice = _build_lattice(_to_code_points(spans))
        decoded = lattice.points[best_path(self._model, lattice)]
        decoded = decoded[decoded > 0]
        return pc.ascii_trim(
            _split_lines(
                _decode_code_points(
                    decoded[run_start_mask(decoded) | (decoded != ord(" "))]
                )
            ),
            " ",
        )

    def _open_spaces(
        self, words: EncodedWords, heads: pa.DictionaryArray, tails: pa.DictionaryArray
    ) -> np.ndarray:
        states = _PrefixStates(self._heads(heads.dictionary)), _BoundaryStates(
            self._tails(tails.dictionary)
        )
        affix_ids = [
            affixes.indices.to_numpy().astype(np.intp) for affixes in (heads, tails)
        ]
        has_next = np.ones(len(words.codes) + 1, bool)
        has_next[words.offsets - 1] = False
        block_offsets = [
            *words.offsets[run_start_mask(words.offsets // _WORDS_PER_BLOCK)],
            len(words.codes),
        ]
        may_join = np.zeros(len(words.codes), bool)
        for block in (slice(a, b) for a, b in pairwise(block_offsets) if a < b):
            block_ids = (ids.take(words.codes[block]) for ids in affix_ids)
            may_join[block] = _find_ambiguous_spaces(
                self._model, *states, *block_ids, has_next[block]
            )
        return may_join

    def _study(self, affixes: pa.StringArray, is_head: bool) -> pa.StructArray:
        """Compute each head's start states or each tail's end states, between two dummy words."""
        left_pad, right_pad = "xy ", " xy\n"
        code_points = _to_code_points(affixes, left_pad, right_pad)
        offsets = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
        starts = offsets[:-1] + len(left_pad)
        ends = offsets[1:] - len(right_pad)
        states = (_score_prefixes if is_head else _endings)(
            self._model, _build_lattice(code_points), starts, ends
        )
        is_single = _isolated_letter_mask(
            _classify_characters(*_unique_with_inverse(code_points))[1]
        )[starts if is_head else ends - 1]
        return pa.StructArray.from_arrays([states, is_single], ["edges", "is_single"])


@lru_cache(maxsize=1 << 16)
def readings(
    character: str, run: int, is_inner: bool, is_spaced: bool, is_number: bool = False
) -> dict[str, float]:
    """Map each reading of ``character`` to its channel cost: "" is a deletion, " " a word break.

    ``run`` is 0 unless the character repeats the previous one, then 1 in a pair and 2 in a longer
    run. ``is_inner`` means the word continues within two characters on both sides, and
    ``is_spaced`` that the character separates isolated letters. ``is_number`` means its
    space-delimited token has no letters and is not spaced out.
    """
    if character == "\n":
        return {character: 0.0}
    if _is_letter(character):
        candidates = {character: 0.0}
    elif character.isdigit():
        candidates = {character: 0.0 if is_number else _DIGIT_IN_WORD_COST}
    elif is_spaced and (character == " " or not is_number):
        candidates = {" ": _SPACED_WORD_BREAK_COST, "": _SPACED_LETTER_COST}
    else:
        candidates = {
            " ": 0.0 if is_number else _ADJACENT_SYMBOL_COSTS.get(character, 0.0)
        }
        if is_inner:
            candidates[""] = _STRAY_SEPARATOR_COST
    candidates |= dict.fromkeys(
        LEET.get(character, "") + HOMOGLYPHS.get(character, ""), _SUBSTITUTION_COST
    )
    if character == WILDCARD and is_inner:
        candidates |= dict.fromkeys("aeiou", _MASKED_VOWEL_COST)
    if run and list(candidates) != [" "]:
        candidates[""] = min(
            candidates.get("", _DOUBLED_LETTER_COST),
            _DOUBLED_LETTER_COST if run == 1 else _ELONGATION_COST,
        )
    return candidates


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _map_slices(
    work: Callable[[pa.StringArray], pa.Array], spans: pa.StringArray
) -> pa.Array:
    blocks = [
        spans[offset : offset + _LATTICE_WORDS]
        for offset in range(0, len(spans), _LATTICE_WORDS)
    ]
    slices = [
        chunk for block in blocks for chunk in iter_text_chunks(block, _LATTICE_BYTES)
    ]
    return pa.concat_arrays([work(chunk) for chunk in slices or [spans]])


def _normalize_spans(spans: pa.StringArray) -> pa.StringArray:
    return _split_lines(
        unicodedata.normalize("NFKC", _join_spans(spans, "", "\n")).lower()
    )


def _to_code_points(
    spans: pa.StringArray, prefix: str = "", suffix: str = "\n"
) -> np.ndarray:
    return np.frombuffer(
        _join_spans(spans, prefix, suffix).encode("utf-32-le"), np.uint32
    )


def _join_spans(spans: pa.StringArray, prefix: str, suffix: str) -> str:
    return (
        utf8_bytes(pc.binary_join_element_wise(prefix, spans, suffix, ""))[0]
        .tobytes()
        .decode()
    )


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


def _split_lines(text: str) -> pa.StringArray:
    return pc.split_pattern(pa.array([text]), "\n").flatten()[:-1]


def _split_heads_and_tails(
    words: pa.StringArray,
) -> tuple[pa.DictionaryArray, pa.DictionaryArray, np.ndarray]:
    """Return each word's head, tail and number of leading unambiguous letters.

    A letter is unambiguous if it has only one reading, and no dependency crosses a full context of
    such letters. So only the head (the prefix through the first such context) and the tail (the
    suffix from the last one) can affect other words.
    """
    code_points = _to_code_points(words)
    alphabet, char_ids = _unique_with_inverse(code_points)
    is_plain = [
        _is_letter(chr(point)) and chr(point) not in HOMOGLYPHS for point in alphabet
    ]
    ambiguous = np.flatnonzero(
        ~(np.array(is_plain, bool).take(char_ids) & run_start_mask(code_points))
    )
    n_unambiguous = np.diff(ambiguous, prepend=-1) - 1
    last_runs = np.flatnonzero(code_points[ambiguous] == ord("\n"))
    first_runs = np.append(0, last_runs + 1)[:-1]
    ends = ambiguous[last_runs]
    starts = ambiguous[first_runs] - n_unambiguous[first_runs]

    full_runs = np.flatnonzero(n_unambiguous >= ORDER - 1)
    context_ends = np.append(
        (ambiguous - n_unambiguous)[full_runs] + ORDER - 1, len(code_points)
    )
    context_starts = np.append(0, ambiguous[full_runs] - (ORDER - 1))
    head_ends = np.minimum(context_ends[np.searchsorted(full_runs, first_runs)], ends)
    tail_starts = np.maximum(
        context_starts[np.searchsorted(full_runs, last_runs, side="right")], starts
    )

    def encode_slices(
        slice_starts: np.ndarray, slice_ends: np.ndarray
    ) -> pa.DictionaryArray:
        selected = code_points.take(
            concat_ranges(slice_starts, slice_ends + 1 - slice_starts)
        )
        selected[np.cumsum(slice_ends + 1 - slice_starts) - 1] = ord("\n")
        return _split_lines(_decode_code_points(selected)).dictionary_encode()

    return (
        encode_slices(starts, head_ends),
        encode_slices(tail_starts, ends),
        n_unambiguous[first_runs],
    )


def _find_ambiguous_spaces(
    model: CharModel,
    prefix_states: _PrefixStates,
    suffix_states: _BoundaryStates,
    head_ids: np.ndarray,
    tail_ids: np.ndarray,
    has_next: np.ndarray,
) -> np.ndarray:
    """Return a mask of the words that may continue past whitespace, as in "b a d" and "terr ible".

    Each end state of a word is combined with each start state of the next, continuing through words
    shorter than a context. A space is a definite word break only if no such joined path costs less
    than breaking at its spaces.
    """
    starts_isolated = prefix_states.is_single[head_ids]
    ends_isolated = suffix_states.is_single[tail_ids]
    is_spaced = has_next & ends_isolated & np.roll(starts_isolated, -1)
    may_join = is_spaced.copy()
    join_costs = np.where(
        is_spaced, _SPACED_LETTER_COST - _SPACED_WORD_BREAK_COST, _STRAY_SEPARATOR_COST
    )

    may_be_short = prefix_states.may_be_short[head_ids]
    # A join saves at most the cost of the following prefixes, up to that of the next long word.
    max_prefix_costs = prefix_states.dearest[head_ids]
    savings = np.cumsum(np.maximum(max_prefix_costs - np.roll(join_costs, 1), 0))
    stops = np.flatnonzero(~(may_be_short & has_next))
    stops = np.repeat(stops, np.diff(stops, prepend=-1))
    remaining_savings = savings[stops] - savings

    # A path's excess is its cost so far minus the cost of breaking at each of its spaces.
    origins = np.flatnonzero(has_next & ~may_join)
    paths, state_ids = suffix_states.of(tail_ids[origins])
    origins = origins[paths]
    contexts = suffix_states.contexts[state_ids]
    excess = suffix_states.costs[state_ids]
    for distance in range(1, ORDER):
        paths, state_ids = prefix_states.of(head_ids[origins + distance])
        origins = origins[paths]
        contexts = contexts[paths]
        positions = origins + distance
        excess = (
            excess[paths] + join_costs[positions - 1] - prefix_states.costs[state_ids]
        )
        limits = remaining_savings[positions]
        active = np.flatnonzero(excess < limits)
        for symbols in prefix_states.spelled:
            letters = symbols.take(state_ids.take(active))
            active = active[letters != WORD_END]
            letters = letters[letters != WORD_END]
            prev_contexts = contexts.take(active)
            excess[active] = new_excess = excess.take(active) + model.cost(
                prev_contexts, letters
            )
            contexts[active] = advance_contexts(prev_contexts, letters)
            active = active[new_excess < limits.take(active)]
        survivors = np.flatnonzero(excess < limits)
        ended = survivors[
            ~is_full_context(prefix_states.contexts[state_ids[survivors]])
        ]
        final_excess = excess.copy()
        final_excess[ended] += model.end_costs(contexts[ended])
        may_join[
            origins[survivors[final_excess[survivors] < 0], None] + np.arange(distance)
        ] = True
        survivors = ended[has_next[positions[ended]]]
        origins = origins[survivors]
        contexts = contexts[survivors]
        excess = excess[survivors]
    # Paths that are still undecided, or start among spaced-out letters, are left to the decoder.
    origins = np.append(origins, np.flatnonzero(is_spaced))
    join_ends = np.zeros_like(stops)
    join_ends[origins] = stops[origins + 1]
    may_join |= np.maximum.accumulate(join_ends) > np.arange(len(head_ids))

    # After a join, a word with several start states may end differently than it does in isolation.
    propagates_join = (
        has_next & np.roll(has_next, 1) & (prefix_states.counts > 1)[head_ids]
    )
    anchors = np.flatnonzero(may_join | ~propagates_join)
    return np.repeat(may_join[anchors], np.diff(anchors, append=len(head_ids)))


def _score_prefixes(
    model: CharModel, lattice: Lattice, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Enumerate each word's readings up to a full context or word break, with their model costs."""
    # Truncate runs of identical positions: repeats beyond a full context add no new prefixes.
    run_starts = np.flatnonzero(run_start_mask(lattice.firsts))
    retained = concat_ranges(
        run_starts, np.minimum(np.diff(run_starts, append=len(lattice.firsts)), ORDER)
    )
    lattice = lattice._replace(
        firsts=lattice.firsts[retained], counts=lattice.counts[retained]
    )
    starts = np.searchsorted(retained, starts)
    ends = np.searchsorted(retained, ends)

    word_ids = np.arange(len(starts))
    contexts = np.zeros(len(starts), np.uint64)
    final_states, step = [contexts[:0]], 0
    while len(word_ids):
        positions = starts[word_ids] + step
        counts = lattice.counts[positions]
        reading_ids = concat_ranges(lattice.firsts[positions], counts)
        word_ids = word_ids.repeat(counts)
        contexts = contexts.repeat(counts)
        is_letter = lattice.symbols[reading_ids] != WORD_END
        contexts = np.where(
            is_letter,
            advance_contexts(contexts, lattice.symbols[reading_ids]),
            contexts,
        )
        step += 1
        is_done = (lattice.points[reading_ids] > 0) & ~is_letter | is_full_context(
            contexts
        )
        is_done |= starts[word_ids] + step >= ends[word_ids]
        states = word_ids.astype(np.uint64) << CONTEXT_BITS | contexts
        final_states.append(states[is_done])
        word_ids, contexts = _distinct_states(states[~is_done])
    word_ids, contexts = _distinct_states(np.concatenate(final_states))

    history = np.zeros_like(contexts)
    costs = np.zeros(len(contexts))
    for symbols in unpack_contexts(contexts):
        costs += model.cost(history, symbols)
        history = advance_contexts(history, symbols)
    return _build_boundary_lists(len(starts), word_ids, contexts, costs)


def _endings(
    model: CharModel, lattice: Lattice, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Return each word's continuation contexts, with costs relative to its best word break."""
    word_ids, contexts, costs = hypotheses_after(model, lattice, ends)
    continues = contexts != 0
    min_break_costs = np.full(len(starts), np.inf)
    np.minimum.at(min_break_costs, word_ids[~continues], costs[~continues])
    excess = costs - _STRAY_SEPARATOR_COST - min_break_costs[word_ids]
    return _build_boundary_lists(
        len(starts), word_ids[continues], contexts[continues], excess[continues]
    )


def _build_boundary_lists(
    n_words: int, word_ids: np.ndarray, contexts: np.ndarray, costs: np.ndarray
) -> pa.ListArray:
    order = np.argsort(word_ids, kind="stable")
    states = pa.StructArray.from_arrays(
        [contexts[order], costs[order]], ["context", "cost"]
    )
    return to_list_array(
        states, lengths_to_offsets(np.bincount(word_ids, minlength=n_words))
    )


def _distinct_states(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    states = np.sort(states)
    word_ids, contexts = np.divmod(states[run_start_mask(states)], 1 << CONTEXT_BITS)
    return word_ids.astype(np.int64), contexts


def _merge_word_runs(
    words: EncodedWords, may_join: np.ndarray
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct runs of joinable words, and codes and offsets with each run as a word."""
    starts, last_indices = (
        np.flatnonzero(np.diff(may_join, prepend=False)).reshape(-1, 2).T
    )
    lengths = last_indices - starts + 1
    fragments = words.distinct.take(words.codes[concat_ranges(starts, lengths)])
    runs = pc.binary_join(
        to_list_array(fragments, lengths_to_offsets(lengths)), " "
    ).dictionary_encode()

    codes = words.codes.copy()
    codes[starts] = len(words.distinct) + runs.indices.to_numpy()
    merged_indices = np.flatnonzero(may_join) + 1
    offsets = words.offsets - np.searchsorted(merged_indices, words.offsets)
    return runs.dictionary, np.delete(codes, merged_indices), offsets


def _build_lattice(code_points: np.ndarray) -> Lattice:
    """Build the lattice for newline-terminated spans. A span without letters has a single path."""
    if not len(code_points):
        return Lattice(
            *(np.zeros(0, dtype) for dtype in (int, int, np.uint32, np.uint64, float))
        )
    alphabet, char_ids = _unique_with_inverse(code_points)
    is_end = code_points == ord("\n")
    is_letter, is_wordlike = _classify_characters(alphabet, char_ids)
    is_separator = ~is_wordlike & ~is_end

    def lead(mask: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(mask, -offset)

    def word_continues(direction: int) -> np.ndarray:
        return lead(is_wordlike, direction) | lead(is_separator, direction) & lead(
            is_wordlike, 2 * direction
        )

    def has_letters_between(is_delimiter: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(lead(is_delimiter, -1))
        return np.logical_or.reduceat(is_letter, starts).repeat(
            np.diff(starts, append=len(code_points))
        )

    is_single = _isolated_letter_mask(is_wordlike)
    is_spaced = lead(is_single, -1) & lead(is_single, 1) & ~is_end
    is_repeat = ~run_start_mask(code_points)
    is_whitespace = is_end | (code_points == ord(" "))
    is_spaced_out = lead(is_spaced & is_whitespace, -1) | lead(
        is_spaced & is_whitespace, 1
    )
    features = (
        char_ids,
        is_repeat * (1 + (lead(is_repeat, -1) | lead(is_repeat, 1))),
        ~is_letter & word_continues(-1) & word_continues(1),
        is_spaced,
        ~has_letters_between(is_whitespace) & ~is_spaced_out,
        has_letters_between(is_end),
    )
    shape = (len(alphabet), 3, 2, 2, 2, 2)
    feature_keys, key_indices = _unique_with_inverse(
        np.ravel_multi_index(features, shape)
    )

    candidates_by_key = []
    for feature_values in np.transpose(np.unravel_index(feature_keys, shape)).tolist():
        char_id, *reading_args, has_letters = feature_values
        candidates = list(readings(chr(alphabet[char_id]), *reading_args).items())
        candidates_by_key.append(candidates if has_letters else candidates[:1])
    counts = np.array([len(candidates) for candidates in candidates_by_key])
    texts, costs = zip(
        *[reading for candidates in candidates_by_key for reading in candidates]
    )
    symbols = [
        encode_letter(text) if text and _is_letter(text) else WORD_END for text in texts
    ]
    return Lattice(
        lengths_to_offsets(counts)[key_indices],
        counts[key_indices],
        np.array([ord(text or "\0") for text in texts], np.uint32),
        np.array(symbols, np.uint64),
        quantise_costs(np.array(costs)),
    )


def _classify_characters(
    alphabet: np.ndarray, char_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of letters and a mask of word-like characters (letters or leetspeak)."""
    is_letter = np.array([_is_letter(chr(point)) for point in alphabet], bool)
    is_leet = np.array([chr(point) in LEET for point in alphabet], bool)
    return is_letter.take(char_ids), (is_letter | is_leet).take(char_ids)


def _isolated_letter_mask(is_wordlike: np.ndarray) -> np.ndarray:
    return is_wordlike & ~np.roll(is_wordlike, 1) & ~np.roll(is_wordlike, -1)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and inverse indices for an array of small non-negative ints."""
    values = values.astype(np.intp, copy=False)
    lookup = np.bincount(values)
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = np.arange(len(distinct))
    return distinct, lookup.take(values)
