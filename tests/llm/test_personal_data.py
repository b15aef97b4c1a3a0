import hashlib
import re

from quarry.llm.personal_data import find_personal_data, mask_personal_data, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for at, digit in enumerate(map(int, reversed(digits))):
        total += digit if at % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def plain_search(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((match.start(), rank, f"{kind}:{match.start()}:{match.end()}"))
    return [s[2] for s in sorted(spans)]


# Invented addresses, numbers and accounts.
SAMPLES = [
    "write to a.b@mail.example.com_c@d.org, or x@y",
    "éé\U0001F600 host 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112, 0000000000000",
    "call +49 (0)30 1234567 or +1-2-3 +12345678901234567",
    "IBAN DE89 3704 0044 0532 0130 00 but not DE88 3704 0044 0532 0130 00",
    "a@b.c@d.e " + "1" * 50_000 + " " + "a." * 50_000,
    None,
    "",
]


def test_equals_plain_search(spark, texts):
    rows = [(at, text) for at, text in enumerate([*SAMPLES, *(t for _, t in texts)])]
    found = personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    total = 0
    for row in found:
        expected = plain_search(rows[row.doc_id][1])
        total += len(expected)
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), rows[row.doc_id]
        assert [s for s in row.spans.split(",") if s and not s.startswith("iban")] == expected
        assert row.n_email == sum(s.startswith("email") for s in expected)
    assert total > 20


def test_account_numbers_are_checked_and_context_raises_the_score(spark):
    row = find_personal_data(spark.createDataFrame([(1, SAMPLES[4])], "doc_id long, text string")).first()
    (account,) = [f for f in row.findings if f.kind == "iban"]
    assert account.value == "DE89 3704 0044 0532 0130 00"
    assert account.score == 0.9


def test_masking_changes_only_personal_data(spark, odd_documents):
    rows = spark.createDataFrame(
        [(1, "mail me@example.org now", 23), (2, "nothing here", 12), (3, None, None)],
        "doc_id long, text string, n_chars long",
    )
    masked = {r.doc_id: (r.text, r.n_chars) for r in mask_personal_data(rows).collect()}
    assert masked == {1: ("mail <EMAIL> now", 16), 2: ("nothing here", 12), 3: (None, None)}
    same = mask_personal_data(odd_documents)
    assert same.schema == odd_documents.schema
    assert sorted(map(str, same.collect())) == sorted(map(str, odd_documents.collect()))
    assert mask_personal_data(odd_documents.limit(0)).count() == 0


def test_texts_with_many_numbers(spark):
    # Invented numbers: short ones, card numbers and overlapping phone numbers, a megabyte in all.
    text = "".join(f"{i} {i % 97:02d}-é 4111 1111 1111 1111; +4{i:09d} 10.0.0.{i % 300}, " for i in range(19_000))
    docs = spark.createDataFrame([(1, text), (2, text[:5_000])], "doc_id long, text string")
    expected = plain_search(text)
    assert len(text) > 1_000_000 and len(expected) > 30_000
    rows = {row.doc_id: row for row in personal_data_report(docs).collect()}
    assert rows[1].spans == ",".join(expected)
    for row in mask_personal_data(docs).collect():
        whole, parts, at = (text, text[:5_000])[row.doc_id - 1], [], 0
        for kind, start, end in (span.split(":") for span in rows[row.doc_id].spans.split(",")):
            parts.append(whole[at : int(start)])
            if int(start) >= at:
                parts.append(f"<{kind.upper()}>")
            at = max(at, int(end))
        assert row.text == "".join([*parts, whole[at:]])
