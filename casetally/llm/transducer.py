"""Streaming byte-level BPE encoder and decoder with memory bounded regardless of text length."""

import codecs
import heapq
import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import chain, pairwise, repeat

import regex

# Byte-level pre-tokenization pattern. Merges never cross pre-token boundaries.
_PRETOKEN_PATTERN = regex.compile(
    r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LONGEST_CONTRACTION = 3

# Letters and digits assigned after Unicode 16.0, in the BMP and the supplementary planes. The
# `tokenizers` library pre-tokenizes with that version, so it treats them as symbols.
_RECENT_BMP_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D"
)
_RECENT_SUPPLEMENTARY_RANGES = (
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F"
    r"\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3"
    r"\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20"
    r"\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96"
    r"\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F"
    r"\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
_MAYBE_RECENT_UNICODE = re.compile(rf"[{_RECENT_BMP_RANGES}\U00010000-\U0010FFFF]")
_RECENT_UNICODE_PRETOKEN_PATTERN = regex.compile(
    re.sub(
        r"\\p\{[LN]\}",
        lambda match: f"[{match[0]}--[{_RECENT_BMP_RANGES}{_RECENT_SUPPLEMENTARY_RANGES}]]",
        _PRETOKEN_PATTERN.pattern,
    ),
    regex.VERSION1,
)

# In a vocabulary file, printable Latin-1 characters map to their own byte value. Characters from
# U+0100 onwards map to the remaining bytes in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_PRETOKEN_LENGTH = 16


def _pretokenize(text: str) -> list[str]:
    use_default_pattern = text.isascii() or not _MAYBE_RECENT_UNICODE.search(text)
    # Releasing the GIL around each match would add more than 50% overhead.
    return (
        _PRETOKEN_PATTERN if use_default_pattern else _RECENT_UNICODE_PRETOKEN_PATTERN
    ).findall(text, concurrent=False)


class MergeList:
    """A BPE vocabulary and its ranked merges. Each merge may depend only on earlier merges.

    `lookahead` is a safe bound in bytes: appending to a pre-token never changes a token that ends
    at least that many bytes before the pre-token's previous end.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ):
        self.specials = dict(special_tokens)
        self.token_bytes = {token_id: token for token, token_id in vocabulary.items()}
        self.token_bytes |= {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        self._byte_ids = [vocabulary[bytes([byte])] for byte in range(0x100)]
        self._rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        self._sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._ranks = {rule[:2]: rank for rank, rule in enumerate(self._rules)}
        self.lookahead = self._sufficient_lookahead()

    @classmethod
    def from_json(cls, content: str) -> "MergeList":
        """Read a plain byte-level BPE in the JSON format of the `tokenizers` library.

        Its truncation and padding are not used. Any other setting that changes ids is refused.
        """
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        def to_bytes(token: str) -> bytes:
            return bytes(map(_CHAR_TO_BYTE.__getitem__, token))

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"]: token["id"] for token in added_tokens},
        )

    def merge(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token, applying merges by lowest rank, then leftmost position."""
        rules = self._rules
        sizes = self._sizes
        get_rank = self._ranks.get
        # Tokens are stored at their first byte's offset. The None is a sentinel for both ends.
        tokens = [*map(self._byte_ids.__getitem__, pretoken), None]
        prev_positions = list(range(-1, len(pretoken)))
        ranks = enumerate(map(get_rank, pairwise(tokens)))
        heap = sorted((rank, pos) for pos, rank in ranks if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, merged = rules[rank]
            if tokens[pos] == left and tokens[pos + sizes[left]] == right:
                tokens[pos], tokens[pos + sizes[left]] = merged, None
                prev_pos = prev_positions[pos]
                next_pos = pos + sizes[merged]
                prev_positions[next_pos] = pos
                if (rank := get_rank((tokens[prev_pos], merged))) is not None:
                    heapq.heappush(heap, (rank, prev_pos))
                if (rank := get_rank((merged, tokens[next_pos]))) is not None:
                    heapq.heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]

    @cached_property
    def pieces(self) -> Mapping[str, Sequence[int]]:
        """Mapping from any complete pre-token to its ids, with a bounded cache for short keys."""
        return _PretokenCache(self)

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on how far left a change at the end of a pre-token can propagate.

        Consider the boundary before which the tokenization is unchanged. A merge across it shifts
        it left by that merge's left token. The token after the boundary is then derived from that
        left token, so only a later merge with such a right token can shift it again. The longest
        such chain of merges gives the bound (based on Berglund and van der Merwe, 2023).
        """
        left_ancestors = {token: (token,) for token in self._byte_ids}
        max_distances = {}
        for left, right, merged in self._rules:
            if (
                left not in left_ancestors
                or right not in left_ancestors
                or merged in left_ancestors
            ):
                raise ValueError("each merge must make a new token out of earlier ones")
            distance = self._sizes[left] + max(
                map(max_distances.get, left_ancestors[right], repeat(0))
            )
            max_distances[left] = max(distance, max_distances.get(left, 0))
            left_ancestors[merged] = (*left_ancestors[left], merged)
        return max(max_distances.values(), default=0)


class _PretokenCache(dict):
    def __init__(self, merges: MergeList):
        self._merges = merges

    def __missing__(self, pretoken: str) -> tuple[int, ...]:
        tokens = tuple(self._merges.merge(pretoken.encode()))
        if len(self) >= _MAX_CACHE_ENTRIES:
            # Evict the newest half, since frequent pre-tokens tend to be cached early.
            for _ in range(len(self) // 2):
                self.popitem()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[pretoken] = tokens
        return tokens


class Encoder:
    """Incremental encoder that emits each token id once further input cannot change it.

    Between calls it buffers a few characters whose pre-token is still undetermined, and at most
    the lookahead plus one token of an incomplete pre-token.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        longest_first = sorted(merges.specials, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_start = max(map(len, merges.specials), default=1) - 1
        self._unread = ""
        self._unfinished = b""

    @property
    def held(self) -> int:
        """Total number of buffered characters and bytes."""
        return len(self._unread) + len(self._unfinished)

    def feed(self, text: str, final: bool = False) -> list[int]:
        """Encode a chunk and return the newly stable ids. `final` flushes and resets the state."""
        ids = []
        *parts, remainder = self._specials.split(self._unread + text)
        for segment, special_token in zip(parts[0::2], parts[1::2]):
            ids += self._finish(_pretokenize(segment))
            ids.append(self._merges.specials[special_token])

        safe_end = (
            len(remainder) if final else max(len(remainder) - self._special_start, 0)
        )
        pretokens = _pretokenize(remainder[:safe_end])
        tail = ""
        if pretokens and not final:
            tail = pretokens.pop()
            # An apostrophe plus one letter may be the start of a contraction.
            if len(tail) == 1 and pretokens[-1:] == ["'"]:
                tail = pretokens.pop() + tail
        ids += self._finish(pretokens)
        # A longer pre-token is a run of one character class; two characters suffice to resume it.
        if len(tail) > _LONGEST_CONTRACTION:
            ids += self._extend(tail[:-2])
            tail = tail[-2:]
        self._unread = tail + remainder[safe_end:]
        return ids

    def _finish(self, pretokens: list[str]) -> Iterable[int]:
        """Encode complete pre-tokens, prepending any buffered bytes to the first."""
        first_ids = ()
        if pretokens and self._unfinished:
            first_ids = self._merges.merge(self._unfinished + pretokens.pop(0).encode())
            self._unfinished = b""
        return chain(first_ids, *map(self._merges.pieces.__getitem__, pretokens))

    def _extend(self, text: str) -> list[int]:
        """Append to the incomplete pre-token and emit the tokens before the lookahead window."""
        buffer = self._unfinished + text.encode()
        stable_ids = []
        end = 0
        for token in self._merges.merge(buffer):
            size = len(self._merges.token_bytes[token])
            if end + size > len(buffer) - self._merges.lookahead:
                break
            stable_ids.append(token)
            end += size
        self._unfinished = buffer[end:]
        return stable_ids


class Decoder:
    """Incremental decoder from token ids to text.

    A token may end mid-character, so up to three bytes of an incomplete UTF-8 sequence are
    buffered. Invalid bytes decode to U+FFFD. Unknown and null ids are skipped.
    """

    def __init__(self, merges: MergeList):
        self._token_bytes = merges.token_bytes
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int | None], final: bool = False) -> str:
        """Decode ids and return the completed characters. `final` marks the end of the text."""
        content = b"".join(map(self._token_bytes.get, ids, repeat(b"")))
        return self._characters.decode(content, final)
