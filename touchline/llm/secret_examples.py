"""Synthetic secrets and hard negatives, injected into ordinary text as training data for the tagger.

Real secrets are rare in a corpus and unlabelled. Every value here is randomly generated and is not a valid credential.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

ALPHABETS = {
    "a": ascii_letters + digits,
    "b": ascii_letters + digits + "+/",
    "d": digits,
    "h": digits + "abcdef",
    "l": ascii_lowercase,
    "u": ascii_uppercase + digits,
    "w": ascii_letters + digits + "-_",
}

# Template syntax: <a:8-12> expands to between 8 and 12 random characters from ALPHABETS["a"].
API_KEY_TEMPLATES = (
    "ghp_<a:36-36>",
    "glpat-<w:20-20>",
    "sk-<a:32-48>",
    "sk_live_<a:24-34>",
    "xoxb-<d:11-12>-<d:12-13>-<a:24-24>",
    "AIza<w:35-35>",
    "ASIA<u:16-16>",
    "eyJ<w:17-33>.eyJ<w:30-70>.<w:43-43>",
    "<b:40-40>",
    "<b:42-86>==",
    "<a:24-64>",
    "<h:32-64>",
)
PASSWORD_TEMPLATES = (
    "<a:8-18>",
    "<l:4-9><d:1-4>",
    "<u:1-1><l:4-8><d:2-4>",
    "<a:4-8>#<a:3-7>",
    "<l:4-7>-<l:4-7>-<d:2-4>",
)

# Context templates, where {} is the placeholder for the secret. Passwords are only detectable in KEYWORD_CONTEXTS.
GENERIC_CONTEXTS = (
    "{}",
    "{}",
    '"{}"',
    "({})",
    "key {}",
    "Authorization: Bearer {}",
    "?<l:2-8>={}&<l:2-6>=<d:1-3>",
)
KEYWORD_CONTEXTS = (
    "password is {}",
    "passphrase: {}",
    "pwd={}",
    "--password {}",
    'DB_PASS="{}"',
    '"credential": "{}",',
    "private_key = '{}'",
    "access_key: {}",
    "auth={}",
    "<l:4-8>://<l:3-8>:{}@<l:3-9>.example/<l:2-8>",
)

# Hard negatives: non-secrets that look like a secret or appear in a similar context.
DECOY_TEMPLATES = (
    "<d:12-19>",
    "<d:4-4>-<d:4-4>-<d:4-4>-<d:4-4>",
    "<d:1-3>.<d:1-3>.<d:1-3>.<d:1-3>",
    "+<d:1-2> (<d:3-3>) <d:3-3>-<d:4-4>",
    "<l:2-14>.<d:1-3>@<l:3-8><d:0-2>.example.org",
    "<h:8-8>-<h:4-4>-<h:4-4>-<h:4-4>-<h:12-12>",
    "<d:4-4>-<d:2-2>-<d:2-2>T<d:2-2>:<d:2-2>:<d:2-2>Z",
    "https://<l:3-9>.example:<d:2-4>/<l:3-9>/<l:3-9><d:0-4>.html",
    "<l:16-34>",
    "getDefaultConnectionFactory<d:0-2>()",
    "AbstractBase64<l:3-8>Encoder",
    "<l:3-8>_<l:3-8> = <d:1-6>",
    '"<l:3-8>": "<l:3-9><d:0-2>",',
    "<l:3-8>=<l:3-9><d:0-2>",
    "<l:2-6><d:1-4>",
    "commit <h:7-10>",
    "password is <l:3-9>",
    "key <l:3-9>",
)


def generate_secret(rng: random.Random) -> tuple[str, str, str]:
    """Return a random API key or password with its context, as ``(prefix, secret, suffix)``."""
    is_key = rng.random() < 0.6
    prefix, suffix = rng.choice(KEYWORD_CONTEXTS + GENERIC_CONTEXTS * 2 * is_key).split(
        "{}"
    )
    return tuple(
        _fill_template(part, rng)
        for part in (
            prefix,
            rng.choice(API_KEY_TEMPLATES if is_key else PASSWORD_TEMPLATES),
            suffix,
        )
    )


def generate_decoy(rng: random.Random) -> str:
    """Return a random hard negative that must not be tagged as a secret."""
    return _fill_template(rng.choice(DECOY_TEMPLATES), rng)


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"<(\w):(\d+)-(\d+)>", expand_placeholder, template)
