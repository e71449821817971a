import hashlib
import random
import re

from ledgerlens.llm.personal_data import luhn, mod97, personal_data, span_digest
from tests.llm.odd_texts import ODD, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x for *_, x in sorted(found))


def test_fixed_kinds_match_their_patterns(spark):
    rng = random.Random(9)  # made-up fragments, no real person's data
    parts = ["a@b.co", "@", ".", "x@y", "é", " ", "-", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "300.1.1.1", "7", "00", "+49", "mail ", "q.r@s-t.u.v"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    rows = span_digest(personal_data(documents(spark, texts))).collect()
    for row, text in zip(sorted(rows), texts, strict=True):
        want = plain_spans(text)
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert row.n_email == want.count("email") and row.n_card == want.count("card")
        assert set(filter(None, want.split(","))) <= set(row.spans.split(","))


def test_account_numbers_and_context(spark):
    # Published example numbers, not real accounts.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 please", "GB83 WEST 1234 5698 7654 32", "ssn: 078-05-1120", "code 078-05-1120"]
    rows = sorted(span_digest(personal_data(documents(spark, texts))).collect())
    assert [r.n_iban for r in rows] == [1, 0, 0, 0]
    assert [r.n_national_id for r in rows] == [0, 0, 1, 0]
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_account_numbers_end_before_the_next_word(spark):
    # Published example numbers, not real accounts; the first number of the last text is made up.
    numbers = ["AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "GB82 WEST 1234 5698 7654 32"]
    texts = [f"{numbers[0]} BIC BKAUATWW", f"{numbers[1]} EUR 100", f"{numbers[2]} BANK OF", f"AB12 CDEF 3456 {numbers[3]}"]
    rows = sorted(span_digest(personal_data(documents(spark, texts))).collect())
    starts = [t.index(n) for t, n in zip(texts, numbers, strict=True)]
    assert [[x for x in r.spans.split(",") if x.startswith("iban")] for r in rows] == [[f"iban:{a}:{a + len(n)}"] for a, n in zip(starts, numbers, strict=True)]


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 400_000, "1" * 400_000, "1." * 200_000, "+1" + " " * 300_000, "a@" * 100_000]
    assert span_digest(personal_data(documents(spark, texts))).count() == 5
