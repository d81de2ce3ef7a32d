import random
import re

from carepulse.llm.near_duplicates import document_classes, near_duplicate_classes, prefix_length, without_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """All links, and classes by following them."""
    sets = {k: shingles(t) for k, t in texts.items()}
    holders = {}
    for k, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(k)
    links, root = {k: set() for k in sets}, {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k in sets:
        common = {}
        for x in sets[k]:
            for other in holders[x]:
                common[other] = common.get(other, 0) + 1
        for other, n in common.items():
            if other < k and n >= 0.8 * (len(sets[k]) + len(sets[other]) - n):
                links[k].add(other)
                a, b = sorted((find(k), find(other)))
                root[b] = a
    return {k: find(k) for k in sets}, links


def test_classes_of_the_documents(spark, documents):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{documents}/documents.parquet").collect()}
    want, _ = brute_force(texts)
    got = {r.doc_id: r for r in document_classes(spark, documents).collect()}
    assert got.keys() == want.keys()
    assert all(got[k].class_id >= want[k] and want[got[k].class_id] == want[k] for k in want)  # no false link
    apart = sum(got[k].class_id != want[k] for k in want)
    assert apart <= 0.02 * sum(want[k] != k for k in want)
    assert all((got[k].n_links > 0) or got[k].class_id == got[k].text_id for k in want)


def test_a_large_group_around_one_text(spark):
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    base = rnd.choices(words, k=300)
    rows = [(0, " ".join(base), 0)]
    for i in range(1, 400):  # each is within 0.8 of the base text, but few of each other
        own = list(base)
        for at in rnd.sample(range(0, 300, 10), 5):
            own[at] = rnd.choice(words)
        rows.append((i, " ".join(own), 0))
    rows += [(1000 + i, " ".join(rnd.choices(words, k=50)), 0) for i in range(100)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string, id int")).collect()}
    assert sum(got[i] == 0 for i in range(400)) >= 396 and all(got[k] == k for k in range(1000, 1100))


def test_links_between_texts_far_from_the_centre(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    base, texts = rnd.choices(words, k=300), {}
    for i in range(0, 700, 2):  # variants of a text (made up) that are mostly below the threshold to each other, each with a near copy of its own
        own = list(base)
        for at in rnd.sample(range(0, 300, 6), 4 + i % 5):
            own[at] = rnd.choice(words)
        texts[i] = " ".join(own)
        own[rnd.randrange(300)] = "changed"
        texts[i + 1] = " ".join(own)
    want, links = brute_force(texts)
    got = {r.doc_id: r for r in near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert all(got[i].class_id == got[i + 1].class_id for i in range(0, 700, 2))
    assert sum(got[k].class_id != want[k] for k in want) <= 7
    assert 0.98 * 2 * sum(map(len, links.values())) <= sum(r.n_links for r in got.values()) <= 2 * sum(map(len, links.values()))


def test_odd_rows(spark):
    long = "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 3000
    rows = [(1, None, 1), (2, "", 1), (3, " \n", 1), (4, "two words", 1), (5, "two\nwords", 1), (6, "Two words", 1), (None, "two words", 1), (7, long, 1), (8, long + "end", 1), (9, "x", 1), (9, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node int")
    got = sorted((r.doc_id or 0, r.class_id, r.text_id, r.n_links) for r in near_duplicate_classes(docs).collect())
    assert got == [(0, None, None, 0), (1, 1, 1, 0), (2, 2, 2, 0), (3, 3, 3, 0), (4, 4, 4, 0), (5, 4, 4, 0), (6, 6, 6, 0), (7, 7, 7, 1), (8, 7, 8, 1), (9, 9, 9, 0), (9, 9, 9, 0)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 7, 9, 9]
    assert near_duplicate_classes(docs.limit(0)).count() == 0
    assert prefix_length() == 6
