"""Document operators against plain versions of what they compute. All texts are made up."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from convene.llm import common, decontamination, language, mixing, personal_data, simhash, templates

R = random.Random(11)


def prose(n, letters=string.ascii_lowercase):
    return " ".join("".join(R.choices(letters, k=R.randint(2, 8))) for _ in range(n))


def test_words_are_told_apart():
    for size in (7, common.HASH_BYTES):
        for _ in range(300):
            texts = [" ".join("".join(R.choices("abé", k=R.randint(1, 9))) for _ in range(R.randint(0, 9))).encode() for _ in range(4)]
            with pytest.MonkeyPatch.context() as m:
                m.setattr(common, "HASH_BYTES", size)
                distinct, numbers, sizes = common.word_numbers(texts)
            assert [distinct[i] for i in numbers] == [w for t in texts for w in t.split()]
            assert sizes.tolist() == [len(t.split()) for t in texts]


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m.group().split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_personal_data_equals_plain_patterns():
    for _ in range(20_000):
        text = "".join(R.choices("ab1.@-+% (é2345", k=R.randint(0, 30)))
        assert personal_data.personal_spans(text) == list(plain_spans(text))
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_terms_that_reveal_an_owner_go(spark):
    near = [(i, f"{prose(12)} the Zorbatt {prose(3)} write to jo@example.org the {prose(12)}") for i in range(5)]
    far = [(100 + i, f"the {prose(20)} write to the") for i in range(80)]
    copies = [(200 + i, "the only Quimble here has kim@example.org the end") for i in range(9)]
    out = {r.id: r.text for r in personal_data.sanitised(spark.createDataFrame(near + far + copies, "doc_id long, text string")).collect()}
    assert all("Zorbatt" not in out[i] and "[EMAIL]" in out[i] and "the" in out[i] for i, _ in near)
    assert all(out[i] == text for i, text in far)
    assert all("Quimble" in out[i] for i, _ in copies)


def test_one_document_reveals_nothing(spark):
    # One made-up document names an address three times beside a word that two others have too.
    rows = [(0, " ".join(f"{prose(12)} Zorbatt jo@example.org {prose(12)}" for _ in range(3)))]
    rows += [(i, f"{prose(20)} Zorbatt {prose(5)}") for i in (1, 2)] + [(i, prose(20)) for i in range(3, 60)]
    assert personal_data.revealing_terms(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0


def test_many_addresses_take_linear_time():
    text = " ".join(f"write to u{i}@example.org" for i in range(20_000))
    found = list(personal_data.surroundings(text, personal_data.personal_spans(text), 3))
    assert len(found) == 20_000 and found[5][1] == ["to", "write", "to", "write", "to", "write"]


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}
    rows = [(i, prose(12, letters[x]), x) for i, x in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.training_rows()
    found = language.identify(docs.where(~learned), language.learn(docs.where(learned))).collect()
    assert len(found) > 20 and np.mean([rows[r.id][2] == r.lang_pred for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    model = language.LanguageModel([("aa", "dach", 3), ("bb", "toit", 3)])
    assert [x for x, _ in model.predict(["dachs", "toi", "", None, "123 ...", "½ ² ①"])] == ["aa", "bb", "und", "und", "und", "und"]


def test_no_language_is_too_rare(spark):
    names = [f"l{i}" for i in range(300)]
    rows = [(i, " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{x}" for x in "abcdef"), names[i]) for i in range(300)]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, lang string")
    assert all(names[r.id] == r.lang_pred for r in language.identify(docs, language.learn(docs, most_docs=1000)).collect())


def test_languages_written_without_spaces_are_learned(spark):
    # Invented paragraphs of Han, kana and Thai letters.
    letters = {"zh": range(0x4E00, 0x4E60), "ja": range(0x3042, 0x3090), "th": range(0xE01, 0xE2F), "aa": range(97, 109)}
    rows = [(i, prose(40, "".join(map(chr, letters[x]))).replace(" ", " " if x == "aa" else ""), x) for i, x in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.training_rows()
    found = language.identify(docs.where(~learned), language.learn(docs.where(learned))).collect()
    assert len(found) > 20 and all(rows[r.id][2] == r.lang_pred and r.score > 0.9 for r in found)


def plain_fingerprint(text):
    w = text.lower().split()
    parts = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    h = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints_and_groups(spark):
    base = [prose(R.randint(0, 60)) for _ in range(60)]
    texts = base + [t + " end" for t in base[:30]] + base[:5]
    assert [simhash.fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]
    fps = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: r.component_id for r in found} == dict(enumerate(group))


def test_gray_index_finds_every_link():
    seeds = [R.getrandbits(64) for _ in range(40)]
    fps = np.array(list({s ^ sum(1 << R.randrange(64) for _ in range(R.randint(0, 4))) & (1 << 64) - 1 for s in seeds for _ in range(20)}), np.uint64)
    bucket = np.zeros(len(fps), np.int64)
    order = np.argsort(simhash.gray_rank(fps))
    index = simhash.GrayIndex(bucket, fps[order])
    found = {(int(a), int(b)) for x, y in index.pairs(np.arange(len(fps)), 4) for a, b in zip(x, y, strict=True)}
    ours = fps[order]
    assert found == {(i, j) for i in range(len(fps)) for j in range(i + 1, len(fps)) if int(ours[i] ^ ours[j]).bit_count() <= 4}


def test_recurring_lines_stay_once(spark):
    # A made-up notice whose date and number vary.
    rows = [(i, f"{prose(12)}\nPosted on {i}.5.2024 by the editors of issue {i} here\n{prose(9)}") for i in range(12)]
    out = {r.doc_id: r for r in templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0].text == rows[0][1]
    assert all(out[i].lines_dropped == 1 and out[i].text.split("\n") == rows[i][1].split("\n")[::2] for i in range(1, 12))


def test_lines_that_end_differently_stay(spark):
    opening = prose(10)
    rows = [(i, f"{opening} on 1.5.2024 {prose(9)}") for i in range(12)]
    out = templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in out) == rows


def test_operators_take_their_own_output(spark):
    docs = spark.createDataFrame([(i, "the same line", "a") for i in range(12)], "doc_id long, text string, source string")
    assert templates.without_recurring_lines(templates.without_recurring_lines(docs)).agg({"lines_dropped": "sum"}).first()[0] == 0
    again = mixing.mixed_documents(mixing.mixed_documents(docs))
    assert again.columns == ["doc_id", "text", "source", "words_taken"] and again.count()


def test_short_recurring_lines_stay_once(spark):
    # Made-up menu lines and notices; the last line holds only values.
    short = ["Read more", "Home", "版权所有，未经许可不得转载", "Copyright 2024"]
    rows = [(i, "\n".join([prose(12), *short, "", "3 17.5"])) for i in range(12)]
    out = {r.doc_id: r for r in templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0].text == rows[0][1]
    assert all(out[i].lines_dropped == 4 and out[i].text == rows[i][1].split("\n")[0] + "\n\n3 17.5" for i in range(1, 12))


def test_long_lines_recur_from_the_second_document_on(spark):
    long, half = prose(60), prose(40)
    rows = [(i, f"{prose(12)}\n{long}\n{half} {prose(20)}\nsee you soon") for i in range(3)]
    out = {r.doc_id: r for r in templates.without_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0].text == rows[0][1]
    assert all(out[i].lines_dropped == 1 and out[i].text == rows[i][1].replace(long + "\n", "") for i in (1, 2))


def test_benchmark_items_are_found(spark):
    tests = [(i, f"{prose(R.randint(8, 30))} ? {prose(R.randint(2, 9))}") for i in range(60)] + [(99, prose(400) + ". " + prose(9))]
    docs = [(i, prose(200)) for i in range(40)]
    leaked = {i: R.choice(tests) for i in range(0, 40, 4)} | {1: tests[-1]}
    docs = [(i, f"{t} {leaked[i][1].upper()}, {prose(R.randint(0, 300))}" if i in leaked else t) for i, t in docs]
    # Only the question, another answer: no leak.
    docs.append((77, tests[3][1].split("?")[0] + "? " + prose(12)))
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string"))
    assert {(r.id, r.item_id) for r in found.collect()} == {(i, t[0]) for i, t in leaked.items()}


def test_items_of_frequent_words_are_found():
    vocabulary = prose(60).split()
    tests = [(i, " ".join(R.choices(vocabulary, k=24)) + " ? " + " ".join(R.choices(vocabulary, k=6))) for i in range(400)]
    index = decontamination.ItemIndex(tests)
    assert min(map(len, index.blocks)) > decontamination.RARE
    for i, text in tests[::10]:
        assert i in {m[0] for m in index.matches(f"{prose(90)} {text} {prose(90)}".encode(), 0.6)}


def test_short_items_and_scripts_without_spaces():
    # Made-up questions with their answers.
    tests = ["Capital of France? Paris", "日本で一番高い山は何ですか？富士山です。", "ประเทศไทยมีเมืองหลวงชื่ออะไร กรุงเทพมหานคร", "中国的首都是哪里？北京"]
    index = decontamination.ItemIndex(list(enumerate(tests)))
    for i, text in enumerate(tests):
        assert [m[0] for m in index.matches(f"{prose(50)}、次の{text}と{prose(50)}".encode() if i else f"{prose(50)} {text}.".encode(), 0.6)] == [i]
    assert not index.matches("Paris, capital of France. 富士山は日本にある。北京在中国。".encode(), 0.6)


def test_search_equals_scoring_all(spark):
    index = decontamination.ItemIndex([(i, prose(12, "abc")) for i in range(70)])
    for _ in range(30):
        query = sorted(R.sample(range(len(index.term)), 60))
        plain = {}
        for t in query:
            for part, weight in zip(*index.lists[t], strict=True):
                plain[part] = plain.get(part, 0) + weight
        found = {p: s for b in range(len(index.common)) for p, s in index.search(query, b, 0.3)}
        assert found == pytest.approx({p: s for p, s in plain.items() if s >= 0.3})


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(R.randint(0, 80)), R.choice(["a", "b", "b", "c", "d", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [r for r in mixing.mix(docs, shard_docs=40).collect()]
    source = {i: s for i, _, s in rows}
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in "abcd"} | {None: sum(len(t.split()) for _, t, x in rows if x is None)}
    weights, total = dict(zip([*"abcd", None], (5, 2, 1, 5, 2), strict=True)), 1.5 * sum(sizes.values())
    target, free = {}, dict(weights)
    while True:
        level = (total - sum(target.values())) / sum(free.values())
        over = [s for s in free if free[s] * level > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            target[s] = 2 * sizes[s]
            del free[s]
    target |= {s: w * level for s, w in free.items()}
    for s in sizes:
        mine = [r for r in found if source[r.id] == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(target[s]) for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= 8 * 6
    assert all(0 <= r.taken <= 2 * r.size == 2 * len(rows[r.id][1].split()) for r in found)
    assert sorted(found) == sorted(mixing.mix(docs.repartition(7), shard_docs=40).collect())
    mixed = mixing.mixed_documents(docs, shard_docs=40).collect()
    assert sum(r.words_taken for r in mixed) == sum(r.taken for r in found) == sum(len(r.text.split()) for r in mixed)


def test_repeated_rows_share_what_they_take(spark):
    rows = [(1, "word " * 1000, "a")] * 6 + [(2, "other " * 4000, "b")]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert mixed.agg({"words_taken": "sum"}).first()[0] == pytest.approx(15_000, abs=20)
