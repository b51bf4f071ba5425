"""A keyed permutation of mixed-radix digit strings, as a Spark SQL expression."""

from __future__ import annotations

import hashlib

from roadstead.llm.expressions import let

ROUNDS = 10


def permute(
    digits: str, radices: str, tweak: str, key: str, inverse: bool = False
) -> str:
    """Return SQL that bijectively maps a digit array to another with the same radices.

    Uses a Feistel network whose halves are the even and odd positions. Each round adds a SHA-256
    of the key, tweak, round number and other half to every digit of one half, modulo its radix.
    This covers exactly the values of the format, so no cycle walking is needed.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    rounds = f"sequence({ROUNDS - 1}, 0)" if inverse else f"sequence(0, {ROUNDS - 1})"
    other_half = "filter(state, (digit, place) -> place % 2 != turn % 2)"
    message = f"concat_ws('|', '{key_digest}', {tweak}, string({radices}), turn, string({other_half}))"
    offset = "bigint(conv(left(sha2(concat(digest, place), 256), 14), 16, 10))"
    shifted_digit = (
        f"int(pmod(digit {'-' if inverse else '+'} {offset}, {radices}[place]))"
    )
    next_state = f"transform(state, (digit, place) -> if(place % 2 = turn % 2, {shifted_digit}, digit))"
    round_expr = let("digest", f"sha2({message}, 256)", next_state)
    return f"aggregate({rounds}, {digits}, (state, turn) -> {round_expr})"
