"""The filter audit against SQL and a plain count over made-up documents."""

from itertools import permutations


from tests.compare import assert_same_rows
from tripsentinel.llm import filter_audit


def test_audit_equals_sql(spark, sf001):
    assert_same_rows(
        filter_audit.filter_interactions(spark, sf001), filter_audit.FILTER_INTERACTIONS_SQL, sf001,
        sort_by=["part", "filter_order", "step"],
    )


def test_odd_rows_equal_a_plain_count(spark):
    clean = " ".join(f"word{i}" for i in range(250))
    texts = [clean, clean, clean + "\x0b", "A$ b", None, "", "", " ", "same " * 300, "same " * 300, "ÀÉ " + clean, clean.upper(), clean + " #"]
    docs = [(i, t, ["a", None, ""][i % 3]) for i, t in enumerate(texts)] + [(20 + i, "hot", "a") for i in range(1500)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 400, 2)] + [(1, None, None)]
    fails = {}
    for doc_id, text, source in docs:
        text = text or ""
        words = [w for w in text.replace("\x0b", " ").split(" ") if w]
        fails[doc_id] = {
            name for name, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                "D": any(c in "#$%&*|" for c in text),
                "E": any(other < doc_id and (t or "") == text for other, t, _ in docs[:30]),
            }.items() if failed
        }
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want = []
    for part in ("", "a"):
        own = [i for i, _, source in docs if (source or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                left = [i for i in own if not fails[i] & set(order[: step - 1])]
                gone = [i for i in left if name in fails[i]]
                removals[name] += len(gone)
                want.append([
                    part, "".join(order), step, len(left) - len(gone), len(gone),
                    sum(name in fails[i] for i in own) - len(gone), sum(fails[i] == {name} for i in own),
                    len(good & set(gone)), len(toxic & set(gone)), name,
                ])
        for row in want:
            row[-1] = removals.get(row[-1], row[-1])
    documents = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, hash string")
    got = filter_audit.audit(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert sorted(map(list, got)) == sorted(want)
    assert filter_audit.audit(documents.limit(0), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_repeated_rows_and_missing_ids_are_nobodys_copy(spark):
    rows = [(1, "x", "a"), (1, "x", "a"), (None, "x", "a"), (2, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (3, 1)
