"""SQL expressions for deterministic pseudorandom values.

Each value is a hash of the seed, the round and the edge. Unlike ``rand()``, it does not depend on
partitioning or row order, so task retries produce the same results.
"""

DEFAULT_SEED = 42


def portable_digest_sql(
    seed: int | str, round_no: int | str, src: str = "src", dst: str = "dst"
) -> str:
    """Return SQL for the hex digest MD5('seed:round:src:dst').

    The leading digits let callers compare random values without converting them to integers.
    """
    return f"md5(concat_ws(':', {seed}, {round_no}, {src}, {dst}))"


def portable_random_sql(
    seed: int | str, round_no: int | str, src: str = "src", dst: str = "dst"
) -> str:
    """Return SQL for a 60-bit pseudorandom integer that is reproducible across engines.

    The value is the first 15 hex digits of MD5('seed:round:src:dst').
    """
    return f"bigint(conv(substr({portable_digest_sql(seed, round_no, src, dst)}, 1, 15), 16, 10))"


def uniform_random_sql(*inputs: int | str) -> str:
    """Return SQL for a cheap uniform value in [0, 1), using the top 53 bits of ``xxhash64``."""
    return f"shiftrightunsigned(xxhash64({', '.join(map(str, inputs))}), 11) / {2**53}D"
