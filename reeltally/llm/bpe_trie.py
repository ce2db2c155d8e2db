"""Batch byte-pair encoding of words using a depth-first trie traversal.

Dropping the last token of an encoding gives the encoding of a shorter prefix. Each prefix therefore
needs only its last token: the unique token that ends there and is compatible with the last token of
the preceding prefix (Berglund and van der Merwe, 2023). The traversal computes it once per trie
node and reuses it for all words with that prefix.
"""

import struct
from collections.abc import Iterable
from math import inf

# Code point offset that distinguishes a word's final symbol from the same character elsewhere.
_END_OF_WORD_OFFSET = 0x1000

_MAX_CACHED_PAIRS = 400_000


def word_to_symbols(word: str) -> str:
    """Convert a word to BPE symbols by marking its last character as end-of-word."""
    return word[:-1] + chr(ord(word[-1]) + _END_OF_WORD_OFFSET)


class TrieEncoder:
    """Encodes words from `word_to_symbols` as packed little-endian 32-bit token ids."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[int, int, int]]) -> None:
        """Initialize from a symbols-to-id map and (left, right, merged) triples in rank order."""
        self._size = max(ids.values()) + 1
        self._ids = ids
        self._ranks = {
            a * self._size + b: rank for rank, (a, b, _) in enumerate(merges)
        }
        self._origins = {
            merged: (rank, a, b) for rank, (a, b, merged) in enumerate(merges)
        }
        self._endings = dict.fromkeys(
            t[:end] for t in ids for end in range(1, len(t) + 1)
        )
        self._can_follow: dict[int, bool] = {}

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Return the packed token ids for each distinct word."""
        if len(self._can_follow) > _MAX_CACHED_PAIRS:
            self._can_follow.clear()
        suffix_tokens = self._endings
        can_follow = self._can_follow
        vocab_size = self._size
        encoded = {}

        # Track the last token and a linked list of all tokens for each prefix on the current path.
        # Stack entries hold a node, its depth and its longest suffix that could start a token.
        last_tokens, token_chains = [-1], [None]
        stack = [(edge, 1, "") for edge in _build_trie(words).items()]
        while stack:
            (symbol, child), depth, suffix = stack.pop()
            suffix += symbol
            while suffix not in suffix_tokens:
                suffix = suffix[1:]
            for token, length, packed in suffix_tokens[suffix] or self._tokens_ending(
                suffix
            ):
                if length == depth:
                    break
                prev_token = last_tokens[depth - length]
                is_compatible = can_follow.get(
                    pair_key := prev_token * vocab_size + token
                )
                if is_compatible is None:
                    is_compatible = can_follow[pair_key] = self._stay_apart(
                        prev_token, token
                    )
                if is_compatible:
                    break
            chain = packed, token_chains[depth - length]
            if isinstance(child, str):
                encoded[child] = _chain_to_bytes(chain)
            else:
                last_tokens[depth:], token_chains[depth:] = [token], [chain]
                for edge in child.items():
                    stack.append((edge, depth + 1, suffix))
        return encoded

    def _tokens_ending(self, symbols: str) -> list[tuple[int, int, bytes]]:
        """Cache and return the reachable tokens that are suffixes of `symbols`, longest first."""
        suffixes = (
            (self._ids.get(symbols[i:]), len(symbols) - i) for i in range(len(symbols))
        )
        self._endings[symbols] = [
            (token, length, struct.pack("<I", token))
            for token, length in suffixes
            if token is not None and self._arises(token)
        ]
        return self._endings[symbols]

    def _arises(self, token: int) -> bool:
        """Return whether the token is reachable, i.e. encoding its symbols produces that token."""
        if token not in self._origins:
            return True
        rank, left, right = self._origins[token]
        return (
            self._arises(left)
            and self._arises(right)
            and self._stay_apart(left, right, rank)
        )

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the boundary of two tokens.

        Undoes their merges in reverse order and checks each pair that was adjacent at the boundary.
        Merges of equal rank apply left to right.
        """
        while self._ranks.get(left * self._size + right, inf) >= rank_limit:
            left_rank, _, left_end = self._origins.get(left, (-1, None, None))
            right_rank, right_start, _ = self._origins.get(right, (-1, None, None))
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol. Each leaf holds the full word."""
    root: dict = {}
    for word in words:
        node = root
        for symbol in word[:-1]:
            node = node.get(symbol) or node.setdefault(symbol, {})
        node[word[-1]] = word
    return root


def _chain_to_bytes(chain: tuple | None) -> bytes:
    packed = []
    while chain:
        token, chain = chain
        packed.append(token)
    return b"".join(packed[::-1])
