"""Plain-Python versions of the wiki parsing rules, written from their definitions, to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
MON = "(?:" + "|".join(MONTHS) + ")"

SCALED = r"\$" + WS + r"*[0-9]+\.?[0-9]*" + WS + r"*[mb]illi?on"
GROUPED = r"\$" + WS + r"*[0-9]{1,3}(?:[,.][0-9]{3})+(?!" + WS + r"[mb]illion)"
RANGE = r"\$[^\n]*[-—–](?![a-z])"
FOOT = r"\[[0-9]+\]" + WS + "*"
D1 = MON + WS + r"[0-9]{1,2}," + WS + r"[0-9]{4}"
D2 = r"[0-9]{4}[^\n][0-9]{2}[^\n][0-9]{2}"
D3 = MON + WS + r"[0-9]{4}"
D4 = r"[0-9]{4}"
HOURS = r"([0-9]+)" + WS + r"*ho?u?r?s?" + WS + r"*([0-9]*)"
MINS = r"([0-9]+)" + WS + r"*m"


def compact(v):
    return None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, bool):
        return "boolean"
    return "number"


def joined(v):
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return " ".join(str(x) if not isinstance(x, str) else x for x in v if x is not None)
    return None


def money_text(v, footnotes=False):
    t = joined(v)
    if t is None:
        return None
    t = re.sub(RANGE, "$", t)
    if footnotes:
        t = re.sub(FOOT, "", t)
    return t


def money(v, footnotes=False):
    from decimal import Decimal

    t = money_text(v, footnotes)
    if t is None:
        return None
    m = re.search(f"(?:{SCALED}|{GROUPED})", t, flags=re.IGNORECASE)
    if not m:
        return None
    s = m.group(0)
    if re.search("[a-zA-Z]", s):
        num = re.search(r"[0-9]+\.?[0-9]*", s).group(0)
        scale = 10**9 if "b" in s.lower() else 10**6
        return float(Decimal(num) * scale)
    return float(re.sub(r"[^0-9]", "", s))


def date_of(text):
    if text is None:
        return None
    m = re.search(f"(?:{D1}|{D2}|{D3}|{D4})", text)
    if not m:
        return None
    s = m.group(0)
    try:
        if re.fullmatch(D1, s):
            name = re.match(MON, s).group(0)
            nums = re.findall("[0-9]+", s)
            return dt.date(int(nums[1]), MONTHS.index(name) + 1, int(nums[0]))
        if re.fullmatch(D2, s):
            return dt.date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
        if re.fullmatch(D3, s):
            name = re.match(MON, s).group(0)
            return dt.date(int(re.findall("[0-9]+", s)[0]), MONTHS.index(name) + 1, 1)
        return dt.date(int(s), 1, 1)
    except ValueError:
        return None


def minutes_of(text):
    if text is None:
        return None
    m = re.search(f"{HOURS}|{MINS}", text)
    if not m:
        return 0.0
    if m.group(3) is not None:
        return float(int(m.group(3)))
    h = int(m.group(1))
    extra = int(m.group(2)) if m.group(2) else 0
    return float(h * 60 + extra)


ALIAS_RULES = {
    "writers": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "release_date_text": ["Released", "Release Date", "Original release", "Release date"],
    "producers": ["Producer", "Produced by", "Producer(s)"],
    "composers": ["Theme music composer", "Music by", "Composer(s)"],
    "production_company": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "country": ["Country of origin", "Country"],
    "director": ["Directed by", "Director"],
    "distributor": ["Distributed by", "Distributor"],
    "editors": ["Edited by", "Editor(s)"],
    "running_time_text": ["Length", "Running time"],
}


def alias(rec, field):
    for k in ALIAS_RULES[field]:
        if k in rec:
            return rec[k], True
    return None, False


def is_film(rec):
    return ("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec


def title_id(rec):
    link = rec.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt[0-9]{7,}", link)
    return m.group(0) if m else None


def as_list(v):
    if v is None:
        return None
    if isinstance(v, list):
        return [compact(x) for x in v]
    return [compact(v)]
