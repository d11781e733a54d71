"""Plain Python versions of the corpus operators, and small made-up documents to try them on."""
import random
import re
from collections import Counter

WORD = "[^\x20\x09-\x0D]+"


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents(seed=1):
    """Rows (doc_id, text, lang, source): random words, copies, near copies and odd texts; none of it real."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(30, 90))) for _ in range(30)]
    for base in texts[:8]:
        words = base.split()
        words[pick.randrange(len(words))] = "changed"
        texts += [base, " ".join(words), base.replace(" ", "\n\t ", 3)]
    texts += [texts[0] + "\n" + texts[1], None, "", " \t\n", "one", "one", "a b", "\u00a0 x\u2003y", "z " * 40, "long " + " ".join(pick.choices(vocabulary, k=4000))]
    return [(i, t, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"s{i % 4}") for i, t in enumerate(texts)]


def groups(rows, size, percent):
    """Smallest id reachable over links between shingle sets, comparing all pairs."""
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(WORD, fold(text))
        k = min(size, len(words))
        sets[i] = {tuple(words[a : a + k]) for a in range(len(words) - k + 1)} if k else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def kept_words(rows, size):
    """Words left after removing windows that also start in a document with a smaller id."""
    words = {i: re.findall(WORD, text or "") for i, text, *_ in rows}
    first = {}
    for i, w in words.items():
        for a in range(len(w) - size + 1):
            key = tuple(w[a : a + size])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for a in range(len(w) - size + 1):
            if first[tuple(w[a : a + size])] < i:
                gone.update(range(a, a + size))
        out[i] = (len(w), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def rule_counts(text):
    text = text or ""
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)
