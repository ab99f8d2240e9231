"""Random keys are found whatever stands before them; words are not taken for keys."""

from __future__ import annotations

import math
import random
import string

from cuenca.llm import secrets


def found_share(before: str, alphabet: str, length: int) -> float:
    # made-up keys
    pick = random.Random(6)
    return sum(bool(secrets.entropy_spans(before + "".join(pick.choices(alphabet, k=length)))) for _ in range(500)) / 500


def test_keys_after_names_and_keys_of_letters():
    for before in ("", "sid=", "KEY_"):
        assert found_share(before, "0123456789ABCDEF", 32) > 0.97
    assert found_share("", string.ascii_letters, 32) > 0.97


def test_words_and_numbers_are_no_keys():
    for text in ("getAccountHistoryForSelectedCustomers", "the/quick-brown-fox/jumps-over_the_lazy-dogs", "internationalization_and_localization"):
        assert not secrets.entropy_spans(text), text
    assert secrets.window_floors("order=73920184657382910465")[-1] == math.inf


def test_every_window_equals_brute_force():
    # made-up strings, among them runs of one character longer than a window
    pick = random.Random(12)
    texts = ["-" * 30 + "BEGIN", "a" * 21, "=" * 60 + "Zk3v" * 9]
    texts += ["".join(pick.choices("aaab01-=Z" if i % 2 else string.ascii_letters + string.digits, k=pick.randint(20, 90))) for i in range(300)]
    for text in texts:
        floors = [pick.choice([1.0, 2.5, 3.4, 3.9]) for _ in range(len(text) - secrets.WINDOW + 1)]
        hits = []
        for a, floor in enumerate(floors):
            part = text[a : a + secrets.WINDOW]
            bits = -sum(part.count(c) / len(part) * math.log2(part.count(c) / len(part)) for c in set(part))
            assert abs(bits - floor) > 1e-9
            hits += [a] if bits >= floor else []
        assert secrets.random_windows(text, floors) == ((hits[0], hits[-1] + secrets.WINDOW) if hits else None)
        secrets.scan(text)


def test_a_public_word_clears_only_its_own_windows():
    assert secrets.entropy_spans("example_key=q7Rt2vLx9ZpK4mWc8YbN1sHd")  # made up
    assert not secrets.entropy_spans("q7Rt2vEXAMPLE9ZpK4mW")
