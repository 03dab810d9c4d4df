"""Plain-Python models of the tokeniser and the brand rules, used as test oracles."""

import regex

ATOM = regex.compile(r"[\p{Latin}0-9]+|.", regex.S)
ESCAPE_TAGS = {"w", "c", "cc", "ul", "ule", "ulian", "uv", "uz", "p", "pba", "pbei", "u", "ud",
               "ude1", "ude2", "ude3", "udeng"}
ESCAPE_WORDS = {"等", "的", "是"}


def atoms(text):
    return ATOM.findall(text)


def default_tag(atom):
    if regex.fullmatch(r"\p{Nd}+", atom):
        return "m"
    if regex.fullmatch(r"[\p{Latin}0-9]+", atom):
        return "nx"
    if regex.fullmatch(r"\p{L}", atom):
        return "x"
    return "w"


class Tokenizer:
    def __init__(self, lexicon):
        self.words = {}
        for word, tag in lexicon.items():
            if word:
                self.words[tuple(atoms(word))] = (word, tag)
        self.k = max((len(a) for a in self.words), default=1)

    def __call__(self, text):
        a = atoms(text)
        out, i = [], 0
        while i < len(a):
            for k in range(min(self.k, len(a) - i), 0, -1):
                hit = self.words.get(tuple(a[i:i + k]))
                if hit:
                    out.append(hit)
                    i += k
                    break
            else:
                out.append((a[i], default_tag(a[i])))
                i += 1
        return out


def vetoes(n, policy="tag_and_word"):
    if n is None:
        return False
    word, tag = n
    if policy == "punct_only":
        return len(word) == 1 and tag != "w"
    if tag == "nrf":
        return True
    if len(word) != 1:
        return False
    if policy == "tag_and_word":
        exempt = tag in ESCAPE_TAGS and word in ESCAPE_WORDS
    else:
        exempt = tag in ESCAPE_TAGS or word in ESCAPE_WORDS
    return not exempt


def passes(tokens, i, policy="tag_and_word"):
    word = tokens[i][0]
    if policy != "punct_only" and regex.fullmatch(r"[A-Za-z]+", word):
        return True
    prev = tokens[i - 1] if i > 0 else None
    nxt = tokens[i + 1] if i + 1 < len(tokens) else None
    return not (vetoes(prev, policy) or vetoes(nxt, policy))


def recognise(tokens, policy="tag_and_word", require_brand=True):
    return [t[0] for i, t in enumerate(tokens)
            if (t[1] == "bn" or not require_brand) and passes(tokens, i, policy)]


def segment(text, lexicon, total):
    """Maximum-probability path; ties keep the first path found (edges in (p, k) order)."""
    import math
    words = {tuple(atoms(w)): (w, t, f) for w, (t, f) in lexicon.items() if w}
    k_max = max((len(a) for a in words), default=1)
    a = atoms(text)
    log_total = math.log(total)
    best = {0: (0.0, [])}
    for p in range(len(a)):
        if p not in best:
            continue
        for k in range(1, min(k_max, len(a) - p) + 1):
            key = tuple(a[p:p + k])
            if key in words:
                w, t, f = words[key]
                s = math.log((f or 0) + 1) - log_total
            elif k == 1:
                w, t, s = a[p], default_tag(a[p]), math.log(1) - log_total
            else:
                continue
            score = best[p][0] + s
            end = p + k
            if end not in best or score > best[end][0]:
                best[end] = (score, best[p][1] + [(w, t)])
    return best[len(a)][1] if a else []
