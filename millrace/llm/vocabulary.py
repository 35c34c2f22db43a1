"""A byte-level BPE vocabulary and its merges, loaded from the tokenizers library's JSON format."""

import heapq
import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyarrow import compute
from tokenizers import Tokenizer

from millrace.llm.batches import to_list_array, sizes_to_offsets, flatten_to_bytes
from millrace.llm.latin_words import FIRST_COMBINING_MARK, LatinSplitter

# The split pattern built into the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern and normalizers for vocabularies that use an end-of-word suffix and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

# The format maps printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
# Longer pieces are merged individually with a heap, as the vectorized merge takes quadratic time.
_MAX_VECTORIZED_WORD_BYTES = 48


class Vocabulary:
    """Lookup tables for encoding words exactly as the tokenizers library does, and decoding ids.

    Supports plain byte-level BPE and lowercased BPE with an end-of-word suffix. In both, tokens
    never span the space before a word. Any other configuration is rejected.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self._marks_word_ends = _marks_word_ends(spec)
        self._split = regex.compile(
            _WORD_PATTERN if self._marks_word_ends else _BYTE_LEVEL_PATTERN
        )
        tokenizer = Tokenizer.from_str(json.dumps(spec | {"model": _EMPTY_BPE_MODEL}))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._latin = LatinSplitter(self._marks_word_ends, self._special_ids)

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._byte_ids = np.array([ids[char] for char in alphabet])
        self._last_byte_ids = np.array([ids[char + suffix] for char in alphabet])

        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        ranks = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._never = ranks[2**63 - 1] = len(merges)
        self._pairs, self._ranks = np.array(sorted(ranks.items())).T.copy()
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )

        id_to_token = {
            token_id: token for token, token_id in (ids | self._special_ids).items()
        }
        self._joins_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        self._tokens = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )

    def encode_words(self, words: Sequence[bytes] | pa.Array) -> pa.ListArray:
        """Return each word's token ids by normalizing, pre-tokenizing and applying BPE merges."""
        words = pa.array(words, pa.binary())
        is_latin = self._latin.accepts(words)
        pieces, offsets = self._latin.split(words.filter(is_latin))
        dict_array = pieces.dictionary_encode()
        latin_ids = concat_lists(
            self._merge(dict_array.dictionary).take(dict_array.indices), offsets
        )
        fallback_ids = self._encode_one_by_one(words.filter(~is_latin).to_pylist())
        return merge_by_mask(is_latin, latin_ids, fallback_ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens. Unknown ids are skipped.

        If the vocabulary has no decoder, the raw token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        offsets = sizes_to_offsets(is_known)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = to_list_array(self._tokens.take(flat_ids[is_known]), np.diff(offsets))
        if not self._joins_bytes:
            return compute.binary_join(tokens, b" ").cast(pa.string())
        joined = compute.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_one_by_one(self, words: Sequence[bytes]) -> pa.ListArray:
        pieces, n_pieces, special_ids = [], [], {}
        special_match = self._special.search(b" ".join(words).decode(errors="replace"))
        for word in words:
            word_start = len(pieces)
            text = word.decode(errors="replace")
            for index, part in enumerate(
                self._special.split(text) if special_match else (text,)
            ):
                if index % 2:
                    special_ids[len(pieces)] = [self._special_ids[part]]
                pieces += [part] if index % 2 else self._pieces(part)
            n_pieces.append(len(pieces) - word_start)

        dict_array = pa.array(pieces, pa.binary()).dictionary_encode()
        merged = self._merge(dict_array.dictionary)
        indices = dict_array.indices.to_numpy().copy()
        indices[list(special_ids)] = len(merged) + np.arange(len(special_ids))
        encodings = pa.concat_arrays(
            [merged, pa.array(list(special_ids.values()), merged.type)]
        )
        return concat_lists(encodings.take(indices), sizes_to_offsets(n_pieces))

    def _pieces(self, text: str) -> list[str] | list[bytes]:
        if text.isascii() or max(text) < FIRST_COMBINING_MARK:
            return self._split.findall(text.lower() if self._marks_word_ends else text)
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            _token_to_bytes(piece)
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        is_short = (
            compute.binary_length(pieces).to_numpy() <= _MAX_VECTORIZED_WORD_BYTES
        )
        short_ids = self._merge_side_by_side(pieces.filter(is_short))
        if is_short.all():
            return short_ids
        ranks = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        long_ids = [
            self._merge_alone(piece, ranks)
            for piece in pieces.filter(~is_short).to_pylist()
        ]
        return merge_by_mask(is_short, short_ids, pa.array(long_ids, short_ids.type))

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE, merging each piece's leftmost lowest-rank pair per iteration."""
        data, offsets = flatten_to_bytes(pieces)
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        ids = np.where(is_last, self._last_byte_ids[data], self._byte_ids[data])

        def get_pair_ranks(left: np.ndarray) -> np.ndarray:
            pairs = ids[left] << 32 | ids.take(left + 1, mode="clip")
            pair_idx = np.searchsorted(self._pairs, pairs)
            can_merge = (self._pairs[pair_idx] == pairs) & ~is_last[left]
            return np.where(can_merge, self._ranks[pair_idx], self._never)

        ranks = get_pair_ranks(np.arange(len(ids)))
        while True:
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            can_merge = best >> 32 < self._never
            if not can_merge.any():
                return to_list_array(ids.astype(np.int32), np.diff(offsets))
            left = best[can_merge] & 0xFFFFFFFF
            ids[left + 1] = self._merged_ids[ranks[left]]
            remaining_idx = np.delete(np.arange(len(ids)), left)
            ids, ranks, is_last = (
                ids[remaining_idx],
                ranks[remaining_idx],
                is_last[remaining_idx],
            )
            offsets = offsets - sizes_to_offsets(can_merge)
            merged_idx = left - np.arange(len(left))
            changed_idx = np.append(merged_idx, np.maximum(merged_idx - 1, 0))
            ranks[changed_idx] = get_pair_ranks(changed_idx)

    def _merge_alone(self, piece: bytes, ranks: dict[int, int]) -> list[int]:
        # Slots vacated by a merge and the end sentinel hold -1, which never matches a pair.
        ids = [
            *self._byte_ids[list(piece[:-1])].tolist(),
            int(self._last_byte_ids[piece[-1]]),
            -1,
        ]
        prev_idx = list(range(-1, len(piece)))
        next_idx = list(range(1, len(piece) + 1))

        def get_pair_rank(left: int) -> int:
            return ranks.get(ids[left] << 32 | ids[next_idx[left]], self._never)

        heap = sorted((get_pair_rank(left), left) for left in range(len(piece)))
        while heap[0][0] < self._never:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_idx[left]
                ids[left], ids[right] = int(self._merged_ids[rank]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for changed_idx in {max(prev_idx[left], 0), left}:
                    heapq.heappush(heap, (get_pair_rank(changed_idx), changed_idx))
        return [token_id for token_id in ids if token_id >= 0]


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine the two parts of an array split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _marks_word_ends(spec: dict) -> bool:
    """Return whether the spec uses end-of-word BPE. Raise ``ValueError`` if it is unsupported."""

    def matches(config: dict, **expected: object) -> bool:
        return all(config.get(key) == value for key, value in expected.items())

    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_plain = (
        not splits and spec["normalizer"] is None and byte_level.get("use_regex", True)
    )
    marks_word_ends = (
        len(splits) == 1
        and matches(
            splits[0], pattern={"Regex": _WORD_PATTERN}, behavior="Removed", invert=True
        )
        and matches(spec["normalizer"] or {}, normalizers=_WORD_NORMALIZERS)
        and matches(byte_level, use_regex=False)
    )
    unsupported = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            " " in token["content"],
        ]
        unsupported += [marks_word_ends and token["normalized"]]
    is_supported_layout = (
        matches(model, type="BPE")
        and matches(byte_level, type="ByteLevel", add_prefix_space=False)
        and (spec["decoder"] is None or matches(spec["decoder"], type="ByteLevel"))
        and (is_plain or marks_word_ends)
    )
    if not is_supported_layout or any(unsupported):
        raise ValueError(
            "only plain byte-level BPE and BPE with marked word ends are supported"
        )
    return marks_word_ends
