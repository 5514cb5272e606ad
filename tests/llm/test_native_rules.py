"""Quality measures and licence notices against plain Python."""

import random
import re
from collections import Counter

from starloom.llm import jobs, licenses, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_lines": len(lines), "n_repeat_words": len(covered)}


def test_quality_measures(spark):
    rnd = random.Random(6)
    vocabulary = ["the", "of", "größe", "x#", "<b>", "***", "ab c", "end.", "\U0001F600"]
    texts = ["".join(rnd.choice(vocabulary) + rnd.choice([" ", "  ", "\n", "\t", "\r\n", "\x0b"]) for _ in range(rnd.choice([1, 2, 3, 4, 40, 900]))) for _ in range(60)]
    texts += [None, "", " \n ", "a b c a b c", "a b c d", "\n\na\n\na\n \n", " lead", "a  b c a b  c", "x " * 70000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in quality.quality_verdicts(df).collect()}
    for i, t in enumerate(texts):
        want = brute_measures(t)
        assert {k: got[i][k] for k in want} == want, (i, t[:200] if t else t)
        assert got[i]["base_failed"] == (want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"])
    assert quality.quality_verdicts(df.limit(0)).count() == 0


def test_rules_keep_prose_and_drop_noise(spark):
    prose = "It is a truth that the reader of this page will find in most of the books on the shelf, as every one of them was " \
            "written by people who had something to say and took the time to say it well, without noise or needless repetition at all in their lines."
    rows = [(0, prose), (1, prose.replace(" ", " ## ")), (2, " ".join(f"zq{i}xv" for i in range(80))), (3, " ".join("w" * 40 + str(i) for i in range(80)))]
    got = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False}


def test_license_notices(spark):
    phrases = licenses.BASE_PHRASES | licenses.MORE_PHRASES
    rnd = random.Random(8)
    parts = [p.upper() if i % 2 else p for i, p in enumerate(phrases)] + ["license", "mit", "the", "cc", "by", "version 2", "Öl", "CC-BY-NC", "under the mit\n-license", "mİt"]
    texts = [" ".join(rnd.choice(parts) + rnd.choice(["", ",", " ."]) for _ in range(rnd.choice([1, 4, 30]))) for _ in range(60)] + [None, "", "...", "license mit", "cc by nc by nc"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, places string")
    got = {r["doc_id"]: r for r in licenses.license_notices(df, phrases).collect()}
    for i, t in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        want = [(label, at) for p, label in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        assert got[i]["n_words"] == len(words) and 0 <= got[i]["score"] <= 1 and (want or got[i]["score"] == 0)
        assert sorted((p["label"], p["start"]) for p in got[i]["places"]) == sorted(want), t
    assert licenses.license_notices(df.limit(0), phrases).count() == 0


def test_license_texts(spark, workdir):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal
 * in the Software without restriction, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies."""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
# 2. Redistributions in binary form must reproduce the above copyright notice."""
    endorse = " 3. Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived from this software."
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    provided = ", provided that the above copyright notice and this permission notice appear in all copies."
    cases = [(mit, [("mit", 0)]), (bsd, [("bsd-2", 0)]), (bsd + endorse, [("bsd-3", 0)]), (isc + provided, [("isc", 7)]), (isc + ".", [("0bsd", 7)]),
             ("x " + bsd + endorse + " " + bsd + " " + mit, None), ("Permission is hereby granted, free of charge, to read this.", []), (bsd[:90], [])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.license_notices(df, licenses.BASE_PHRASES | licenses.MORE_PHRASES).collect()}
    for i, (text, want) in enumerate(cases):
        places = [tuple(p) for p in got[i]["texts"]]
        assert places == want if want is not None else sorted(label for label, _ in places) == ["bsd-2", "bsd-3", "mit"], text
        assert (got[i]["score"] > 0) == bool(places) and not got[i]["places"]
    df.write.parquet(f"{workdir}/documents.parquet")
    first = jobs.document_licenses(spark, workdir).where("doc_id = 0").first()
    assert (first["labels"], first["base_labels"], first["n_base"]) == ("mit", "", 0)
