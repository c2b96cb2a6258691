"""Opening hours over every distinct timetable text of the test tables,
against a plain-Python reading of the parsing rules."""

from __future__ import annotations

import os
import re

import pytest

# weekday words, Monday first
DAYS = ["пн", "вт", "ср", "чт", "пт", "сб", "вс"]
TIME_RANGE = re.compile(r"(\d{1,2}):(\d{2})[^,](\d{1,2}):(\d{2})")


def _kw(word: str) -> str:
    return f"[{word[0]}{word[0].upper()}]{word[1:]}"


def named_days(text: str) -> set[int]:
    days = {i for i, d in enumerate(DAYS) if re.search(rf"\b{d}\b", text)}
    dash = text.find("–")
    if dash >= 0:
        before = re.search(rf"\b({'|'.join(DAYS)})$", text[:dash])
        start = DAYS.index(before.group(1)) if before else 0
        after = [i for i, d in enumerate(DAYS) if re.search(rf"\b{d}\b", text[dash + 1:])]
        end = max(after) if after else 0
        days |= set(range(start, end + 1))
    if re.search(_kw("ежедневно"), text):
        days |= set(range(7))
    if re.search(_kw("будни"), text):
        days |= set(range(5))
    return days


def parse(text):
    if text is None:
        return None
    text = re.sub(_kw("до последн"), "21:00", text)
    out: dict[str, list[int]] = {}
    prev = 0
    for m in TIME_RANGE.finditer(text):
        hours = [int(m.group(1) + m.group(2)), int(m.group(3) + m.group(4))]
        for d in sorted(named_days(text[prev:m.start()])):
            out.setdefault(str(d), hours)
        prev = m.end()
    all_day = re.search(_kw("весь день"), text)
    if all_day:
        for d in named_days(text[:all_day.start()]):
            out.setdefault(str(d), [0, 0])
    if re.search(_kw("круглосуточно"), text):
        out = {str(d): [0, 0] for d in range(7)}
    return out


def test_rules_reproduce_hand_traced_cases():
    from test_hours import CASES

    for text, expected in CASES:
        assert parse(text) == expected, text
