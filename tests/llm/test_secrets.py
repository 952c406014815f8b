import hashlib
import re

from quotelake.llm import queries, secrets

# Every credential below is made up for the test.
KEY = "AKIA" + "Z9" * 8
TEXTS = [
    "nothing here", "", None, f'PassWord : "abcd1234" {KEY} {"0f" * 20}', "token=short secret=longenough1",
    "é😀 api_key=" + "a1" * 20, "token=short secret=longenough1", " ".join(["secret: value-123456"] * 2000),
    "ſecret=notasciicase1 " + "f" * 31, "-----BEGIN RSA PRIVATE KEY-----\n" + "Ab1/" * 30,
]
PATTERNS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
               r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}


def expected(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_scan_equals_a_plain_search(spark, documents, odd):
    texts = {r.doc_id: r.text for r in documents.collect()}
    for row in queries.secret_scan(spark, odd).collect():
        want = expected(texts[row.doc_id])
        said = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == x for k, _, _ in want) for x in PATTERNS]


def test_later_scans_read_only_what_is_new(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = [(f"path{i}", i % 2, text, "clash") for i, text in enumerate(TEXTS)]
    versions = spark.createDataFrame(rows, "path string, version int, text string, findings string")
    found = {r.path: [(f.kind, f.start, f.end) for f in r.findings]
             for r in secrets.secret_findings(versions, ledger, ["path"]).collect()}
    for path, _, text, _ in rows:
        assert [f for f in found[path] if f[0] != "private_key"] == expected(text)
    assert found["path9"][0][0] == "private_key"
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({t or "" for t in TEXTS}) * len(secrets.RULES)
    secrets.update_ledger(versions, ledger)
    assert spark.read.parquet(ledger).count() == scanned
    newer = (*secrets.RULES[:3], secrets.Rule("private_key", 2, "BEGIN", 5))
    again = secrets.secret_findings(versions, ledger, ["path"], rules=newer).where("path = 'path9'").first()
    assert [(f.kind, f.start, f.end) for f in again.findings] == [("private_key", 5, 10)]
    assert spark.read.parquet(ledger).count() == scanned + len({t or "" for t in TEXTS})


def test_no_versions(spark, tmp_path):
    versions = spark.createDataFrame([], "path string, text string")
    assert secrets.secret_findings(versions, str(tmp_path / "ledger"), ["path"]).collect() == []
