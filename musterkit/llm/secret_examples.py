"""Synthetic labelled findings generated from well-known formats.

A corpus rarely contains every kind of secret, and rules can only label the ones they already match.
These examples add training data for the remaining kinds and for benign strings that resemble them.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from musterkit.llm.secret_candidates import Candidate, find_candidates

ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url": string.ascii_letters + string.digits + "-_",
    "any": string.ascii_letters + string.digits + "!#$%&*^",
}
NAMES = (
    "account address all amount array buffer builder by cache client config content count "
    "data default document element error event factory file first format get handler http "
    "id image index input item key length list manager max message model name number "
    "object option page path query reader report request response result server service "
    "set size source state stream string table test text time to type update user value "
    "version view window"
).split()

# Template syntax: {alphabet:n} and {alphabet:n-m} expand to that many random characters; {name},
# {Name} and {NAME} expand to a random word from `NAMES` in the matching case.
SECRET_FORMATS = (
    "ghp_{mixed:36}",
    "glpat-{url:20}",
    "sk_live_{mixed:24}",
    "sk-{mixed:32-48}",
    "xoxb-{digits:11}-{digits:12}-{mixed:24}",
    "AIza{url:35}",
    "AKIA{upper:16}",
    "ASIA{upper:16}",
    "eyJ{url:17-33}.eyJ{url:30-60}.{url:43}",
    "{name}_{mixed:24-40}",
    "{mixed:20-64}",
    "{lower:24-40}",
    "{upper:24-40}",
    "{base64:40}",
    "{base64:22-86}==",
    "{HEX:32-64}",
)
PASSWORD_FORMATS = ("{any:8-20}", "{mixed:8-16}", "{Name}{digits:2-4}!{mixed:2-5}")
PLACEHOLDER_FORMATS = (
    "<{name}-{name}>",
    "[{NAME}]",
    "${{NAME}_{NAME}}",
    "********",
    "{name}.{name}({name})",
    "{name}_{name}",
    "{name}{name}",
    "{Name}{name}",
)
BENIGN_FORMATS = (
    "{digits:12-20}",
    "{digits:4}-{digits:4}-{digits:4}-{digits:4}",
    "{digits:2-3}.{digits:1-3}.{digits:2-3}.{digits:1-3}",
    "{digits:3}-{digits:3}-{digits:4}",
    "20{digits:2}-0{digits:1}-1{digits:1}T1{digits:1}:{digits:2}",
    "{hex:8}-{hex:4}-4{hex:3}-{hex:4}-{hex:12}",
    "{name}-{digits:1}.{digits:1-2}.{digits:1-2}.tar.gz",
    "{NAME}-20{digits:2}-{digits:4-6}",
    "{name}_{digits:8}_{name}.csv",
    "/{name}/{name}/{name}{digits:1-2}/{name}.py",
    "https://www.{name}.com/{name}/{digits:3-6}/{name}-{name}",
    "{name}{name}.{digits:2}@{name}.org",
    "{name}@mail{digits:1}.{name}.com",
    "{name}{Name}{Name}{Name}",
    "{Name}{Name}{Name}{digits:0-2}",
    "{name}{name}{name}{digits:1-4}",
)

# Context templates; "|" marks where the value is inserted.
CREDENTIAL_CONTEXTS = (
    'password = "|"',
    "pwd=|",
    '"key": "|",',
    "{NAME}_KEY=|",
    "auth: |",
    "Bearer |",
    "db://{name}:|@{name}",
)
PLAIN_CONTEXTS = ("|", "|", "|", "|.", "(|)", '"|"', "{name}: |", '{name} = "|"')

WHITESPACE_CHARS = "   \n"
PUNCTUATION_CHARS = "!#$%&*,;?|"

TEMPLATE_FIELD_PATTERN = re.compile(r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}")


def generate_synthetic_findings(
    count: int, prose: Sequence[str], seed: int
) -> list[tuple[Candidate, bool]]:
    """Generate ``count`` labelled findings, each surrounded by samples of ``prose`` or noise."""
    rng, findings = Random(seed), []
    categories = (
        (SECRET_FORMATS, PLAIN_CONTEXTS + CREDENTIAL_CONTEXTS, True),
        (PASSWORD_FORMATS, CREDENTIAL_CONTEXTS, True),
        (BENIGN_FORMATS, PLAIN_CONTEXTS, False),
        (PLACEHOLDER_FORMATS, CREDENTIAL_CONTEXTS, False),
    )
    while len(findings) < count:
        formats, contexts, is_secret = rng.choices(categories, weights=(3, 1, 5, 2))[0]
        prefix, suffix = fill_template(rng.choice(contexts), rng).split("|")
        before = _generate_context(prose, rng) + rng.choice(WHITESPACE_CHARS) + prefix
        after = suffix + rng.choice(PUNCTUATION_CHARS) * rng.choice((0, 0, 0, 1, 3))
        after += rng.choice(WHITESPACE_CHARS) + _generate_context(prose, rng)
        value = fill_template(rng.choice(formats), rng)
        start = len(before.lstrip())
        for candidate in find_candidates(f"{before}{value}{after}".strip()):
            if start <= candidate.start < start + len(value):
                findings.append((candidate, is_secret))
    return findings[:count]


def _generate_context(prose: Sequence[str], rng: Random) -> str:
    """Generate label-independent filler text, varied so that the network learns to ignore it."""
    return rng.choice(
        [
            "",
            rng.choice(prose) if prose else "",
            rng.choice(prose).upper() if prose else "",
            fill_template("{name} {name} {name}", rng),
            "".join(rng.choices(string.ascii_lowercase + "éééé    ,.", k=16)),
            "".join(
                rng.choices(string.ascii_letters + PUNCTUATION_CHARS + "      ", k=16)
            ),
            fill_template(rng.choice(BENIGN_FORMATS + SECRET_FORMATS), rng),
        ]
    )


def fill_template(template: str, rng: Random) -> str:
    """Replace each field in the template with a random value."""

    def expand_field(match: re.Match) -> str:
        kind, min_length, max_length = match.groups()
        if kind in ALPHABETS:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(ALPHABETS[kind], k=length))
        name = rng.choice(NAMES)
        return {"name": name, "Name": name.title(), "NAME": name.upper()}[kind]

    return TEMPLATE_FIELD_PATTERN.sub(expand_field, template)
