"""Personal data by weak supervision.

Patterns with checks find addresses of people and machines, card and phone numbers; those spans always
stand. Looser patterns propose further spans, and three labelers vote on every proposal: a check of its
form, a gazetteer of known beginnings, and the words around it. Expectation-maximisation estimates from
how often the votes agree how reliable each labeler is. Its posteriors train the final classifier, a naive
Bayes model over features of the span itself, which decides on the proposals. Votes and features take few
values, so all that reaches the driver is one count per combination of them.

Every step takes time in proportion to a text's length and matches, or nearly so: places are running sums,
and overlaps are found by bisection.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.llm.text import ascii_lower, free_name, settle

#: Kinds in the order in which spans at one place are listed. Repetition is possessive where nothing is
#: gained by giving characters back, so long runs take linear time. After a failure no match can begin
#: inside the same run, so a run is tried at its start or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: All kinds; secrets have no fixed form and are only ever proposed.
KINDS = (*PATTERNS, "secret")
#: Looser forms: numbers without a country code, addresses written out to escape harvesters, and long
#: values without spaces that a name is set to.
PROPOSALS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}+){1,5}+",
    "phone": r"(?<![0-9+().-])(?<![0-9+)] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])",
    "secret": r"(?<=[=:] {0,2}[\"'])[A-Za-z0-9+/_.=-]{16,512}+(?=[\"'])",
}
#: Words before a span that speak for each kind, and words that speak against all.
CONTEXT = {
    "email": r"\b(?:e-?mail|mail|contact|write|reach|address)\b",
    "phone": r"\b(?:phone|tel|telephone|call|mobile|cell|fax|contact|reach|dial)\b",
    "secret": r"(?:token|secret|passw(?:or)?d|pwd|api_?-?key|access_?-?key|private_?-?key|credentials?|auth|bearer)[\"']? {0,2}[=:] {0,2}[\"']?$",
}
AGAINST = r"\b(?:order|invoice|isbn|issn|version|part|serial|ticket|article|page|item|ref|sku|sha\d*|md5|commit|checksum|digest|etag|class|href|src|url|file|path)\b"
#: Area codes that are never given out, by their first digits, and well-known endings of mail domains.
NO_AREA = r"^\(?(?:0|1|[2-9]11|555)"
MAIL_ENDINGS = r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk|info)$"
#: Beginnings that some services give their keys.
SECRET_FORMS = r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w+|xox[a-z]-.+|eyJ.+)$"
#: Names of values that look like keys but are public.
PUBLIC_NAMES = r"\b(?:sha\d*|md5|commit|checksum|digest|etag|hash|class|href|src|url|id|title|name)[\"']? {0,2}[=:]"
#: Characters before a span that count as its surroundings.
BEFORE = 40
#: Numbers added up in a row before their sums are joined.
RUN = 256
ROUNDS = 50
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number passes the Luhn check: every second digit from the right is doubled."""
    turned = F.reverse(digits)
    values = F.transform(F.sequence(F.lit(1), F.char_length(digits)), lambda i: F.when(
        i % 2 == 1, F.substring(turned, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(turned, i, F.lit(1)).cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    count = F.char_length(_digits(match))
    return {"email": F.lit(True), "ip": match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
            "card": F.when(count.between(12, 19), _luhn(_digits(match))).otherwise(False), "phone": count.between(9, 15)}[kind]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _before(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each of some whole numbers, the combination (by ``add``, from 0) of all numbers before it.

    An array that grows by one element at a time is copied each time, so only short runs do.
    """
    def scan(start: Column, run: Column) -> Column:
        none = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("found"))
        return F.aggregate(run, none, lambda done, x: F.struct(
            add(done["sum"], x).alias("sum"), F.concat(done["found"], F.array(done["sum"])).alias("found")))["found"]

    runs = lambda v: F.transform(F.sequence(F.lit(0), (F.size(v) / RUN).cast("int")), lambda k: F.slice(v, k * RUN + 1, F.lit(RUN)))
    zero = F.lit(0)
    return _with(values, lambda v: _with(runs(v), lambda parts: _with(
        scan(zero, F.transform(parts, lambda part: F.aggregate(part, zero, add))),
        lambda starts: F.flatten(F.transform(parts, lambda part, k: scan(F.get(starts, k), part))))))


def _places(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, its ``start`` and ``end`` in code points, and the text right ``before`` it.

    The text between matches comes from splitting at them; lengths add up to places.
    """
    empty = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

    def place(found: Column) -> Column:
        gap = lambda k: F.get(found["between"], k)
        lengths = F.transform(found["matches"], lambda m, k: F.char_length(gap(k)) + F.char_length(m))
        return _with(_before(lengths, lambda a, x: a + x), lambda ends: F.transform(found["matches"], lambda m, k: _with(
            F.get(ends, k) + F.char_length(gap(k)), lambda start: F.struct(
                start.alias("start"), (start + F.char_length(m)).alias("end"), m.alias("match"), F.right(gap(k), F.lit(BEFORE)).alias("before")))))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("between"))
    return F.when(text.rlike(pattern), _with(found, place)).otherwise(empty)


def base_spans(text: Column) -> Column:
    """Checked matches of all kinds, by start and then kind: ``start``, ``place`` of the kind, ``end``."""
    def checked(place: int, kind: str) -> Column:
        good = F.filter(_places(text, PATTERNS[kind]), lambda m: _valid(kind, m["match"]))
        return F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end")))

    return F.array_sort(F.concat(*(checked(place, kind) for place, kind in enumerate(PATTERNS))))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _apart(spans: Column, base: Column) -> Column:
    """Those of ``spans`` that touch none of the sorted ``base`` spans."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(28))))

    def free(m: Column, reach: Column) -> Column:
        # Base spans that begin before m ends; none of them may reach beyond m's start.
        ahead = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(base, n + step - 1)["start"] < m["end"], n + step).otherwise(n))
        return F.get(reach, ahead) <= m["start"]

    ends = F.concat(F.transform(base, lambda b: b["end"]), F.array(F.lit(0)))
    return F.when(F.size(spans) > 0, _with(_before(ends, lambda a, x: F.greatest(a, x)), lambda reach: F.filter(spans, lambda m: free(m, reach)))).otherwise(spans)


def proposals(text: Column, base: Column) -> Column:
    """Loose matches that touch no base span, with the labelers' votes and the span's own features."""
    def proposed(kind: str, pattern: str) -> Column:
        def judge(m: Column) -> Column:
            before, match = ascii_lower(m["before"]), m["match"]
            if kind == "phone":
                form = _vote(match.rlike(r"^\([0-9]{3}\) |^([0-9]{3})([.-])[0-9]{3}\2"), match.rlike(r"^[0-9]{3} "))
                known = _vote(F.lit(False), match.rlike(NO_AREA))
            elif kind == "email":
                form = _vote(match.rlike(r"[\[(]dot[\])]"), match.rlike(r"\.[0-9]+$"))
                known = _vote(match.rlike(MAIL_ENDINGS), F.lit(False))
            else:
                form = _vote(match.rlike(r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_=-]{20,}$"), match.rlike(r"^[A-Za-z]+$|^[0-9.]+$|^[a-z]+([-_./][a-z]+)+$"))
                known = _vote(match.rlike(SECRET_FORMS) | before.rlike(CONTEXT[kind]), before.rlike(PUBLIC_NAMES) | match.rlike(r"(?i)example|xxxx|your|changeme"))
            context = _vote(before.rlike(CONTEXT[kind]), before.rlike(AGAINST))
            features = F.array(
                F.concat(F.lit(f"{kind} mark "), F.regexp_extract(match, r"([\[( .-])", 1)),
                F.concat(F.lit(f"{kind} before "), F.when(before.rlike(r"[:=]\s*$"), "colon").when(before.rlike(r"[a-z]\s*$"), "word").otherwise("other")),
                F.concat(F.lit(f"{kind} cue "), context.cast("string")))
            return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"), m["end"].alias("end"),
                            F.array(form, known, context).alias("votes"), features.alias("features"))

        return F.transform(_apart(_places(text, pattern), base), judge)

    return F.concat(*(proposed(kind, pattern) for kind, pattern in PROPOSALS.items()))


def estimate(counts: Sequence[tuple[Sequence[int], float]]) -> dict[tuple[int, ...], float]:
    """Posterior that a span is personal data, per combination of votes, by expectation-maximisation.

    ``counts`` has the votes (1, 0 or -1 per labeler) and how often they occur. Each labeler has a chance
    of each vote on true and on false spans; the start trusts every vote a little.
    """
    votes = [tuple(v) for v, _ in counts]
    chance = {v: 1 / (1 + math.exp(-sum(v))) for v in votes}
    for _ in range(ROUNDS):
        total = sum(n for _, n in counts)
        true = sum(chance[v] * n for v, (_, n) in zip(votes, counts, strict=True))
        odds = dict.fromkeys(votes, math.log((true + 1) / (total - true + 1)))
        for labeler in range(len(votes[0]) if votes else 0):
            for value in (-1, 0, 1):
                cast = [(v, n) for v, (_, n) in zip(votes, counts, strict=True) if v[labeler] == value]
                # A vote for counts twice on true spans beforehand, a vote against on false ones.
                yes = (sum(chance[v] * n for v, n in cast) + 1 + (value > 0)) / (true + 4)
                no = (sum((1 - chance[v]) * n for v, n in cast) + 1 + (value < 0)) / (total - true + 4)
                for v, _ in cast:
                    odds[v] += math.log(yes / no)
        chance = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
    return chance


def train_classifier(counts: Sequence[tuple[Sequence[int], Sequence[str], float]]) -> tuple[float, dict[str, float]]:
    """Prior log odds, and the log odds each span feature adds, from votes, features and their counts."""
    by_votes: dict[tuple[int, ...], float] = {}
    for votes, _, n in counts:
        by_votes[tuple(votes)] = by_votes.get(tuple(votes), 0) + n
    chance = estimate(sorted(by_votes.items()))
    true = sum(chance[tuple(v)] * n for v, _, n in counts)
    false = sum(by_votes.values()) - true
    held: dict[str, list[float]] = {}
    for votes, features, n in counts:
        for feature in features:
            both = held.setdefault(feature, [0.0, 0.0])
            both[0] += chance[tuple(votes)] * n
            both[1] += (1 - chance[tuple(votes)]) * n
    return math.log((true + 1) / (false + 1)), {
        f: math.log((yes + 1) / (true + 2)) - math.log((no + 1) / (false + 2)) for f, (yes, no) in held.items()}


def _accepted(proposal: Column, prior: float, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(False)
    table = F.create_map(*(F.lit(x) for pair in sorted(weights.items()) for x in pair))
    return F.aggregate(proposal["features"], F.lit(prior), lambda total, f: total + F.coalesce(table[f], F.lit(0.0))) > 0


def find_personal_data(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, dict[str, str]]:
    """``docs`` without their text but with the personal data found in it, and the added columns' names.

    Added are ``base`` and ``spans``: arrays of ``start``, ``place`` (of the kind in ``KINDS``) and
    ``end``, in code points and sorted. ``spans`` holds the base spans and accepted proposals. A null
    text counts as empty and has none.
    """
    rest = docs.drop(text_col)
    new = {n: free_name(rest, n) for n in ("base", "spans", "proposed")}
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn(new["base"], base_spans(text)).select(
        *rest.columns, new["base"], proposals(text, F.col(new["base"])).alias(new["proposed"]))
    found = settle(found, "personal-data")
    counts = (found.select(F.explode(new["proposed"]).alias("p")).groupBy("p.votes", "p.features").count().collect())
    prior, weights = train_classifier([tuple(r) for r in counts])
    added = F.transform(F.filter(F.col(new["proposed"]), lambda p: _accepted(p, prior, weights)),
                        lambda p: F.struct(p["start"].alias("start"), p["place"].alias("place"), p["end"].alias("end")))
    return (found.select(*rest.columns, new["base"], F.array_sort(F.concat(F.col(new["base"]), added)).alias(new["spans"])),
            {n: new[n] for n in ("base", "spans")})
