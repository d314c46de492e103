"""Made-up words shared by the tests of this folder."""

import random


def words(seed: int, count: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(count)]
