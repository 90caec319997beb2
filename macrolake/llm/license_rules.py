"""License detection rules, loaded from `license_rules.txt`."""

from importlib.resources import files
from typing import NamedTuple

# Priority by evidence type, from a machine-readable tag down to a phrase that names no license.
PRIORITIES = {"tag": 100, "link": 95, "text": 90, "title": 80, "name": 60, "hint": 30}

_SHORTHANDS = {
    "<license>": "licen[sc]e",
    "<v>": "(?:version |ver |v ?)?",
    "<tag>": "spdx license identifier",
    "<later>": "(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<published>": "as published by the free software foundation",
}


class Rule(NamedTuple):
    """A license rule: a regex over lower-case words and a keyword that every match contains."""

    label: str
    priority: int
    keyword: str
    pattern: str


def parse_rules(rules_text: str) -> tuple[Rule, ...]:
    """Parse lines of label, evidence type, keyword and pattern, skipping blanks and # comments."""
    rules = []
    for line in map(str.strip, rules_text.splitlines()):
        if line and not line.startswith("#"):
            label, evidence_type, keyword, pattern = line.split(maxsplit=3)
            for shorthand, expansion in _SHORTHANDS.items():
                pattern = pattern.replace(shorthand, expansion)
            rules.append(Rule(label, PRIORITIES[evidence_type], keyword, pattern))
    return tuple(rules)


RULES = parse_rules(
    files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
)
