"""Made-up labelled findings that the secret scan learns from until reviewed ones are at hand.

Nothing here was ever a real credential: every value is drawn from a seeded generator. Credentials
stand beside what is often taken for them: digests, identifiers, numbers, names, placeholders and
references in code.
"""

from __future__ import annotations

import base64
import random
import string

SEED = 11
LETTERS_AND_DIGITS = string.ascii_letters + string.digits

PLAIN_WORDS = (
    "about account after again another before between change could every first found given group house large "
    "later letter light little many market might morning number often order other people place point report "
    "right river second should small sound still story summer their there these thing think three through "
    "today under until water where which while white winter world would write year young"
).split()
CREDENTIAL_NAMES = (
    "password passwd pwd secret token api_key apikey access_key secret_key private_key auth_token "
    "client_secret passphrase credential access_token"
).split()
DIGEST_NAMES = (
    "commit sha sha1 sha256 sha512 md5 checksum digest hash revision etag integrity fingerprint blob tree parent"
).split()
ID_NAMES = "id uuid guid request_id trace_id order user_id device session_id build version serial".split()
OWNERS = ["", "", "", "db_", "app_", "my_", "aws_", "smtp_", "service_", "admin_"]
PLACEHOLDERS = (
    "your-{name}-here your_{name} <{name}> <your-{name}> ${{{NAME}}} {{{{{name}}}}} %{NAME}% changeme change-me "
    "xxxxxxxxxxxxxxxx **************** example-{name} insert-{name}-here REPLACE_ME TODO none null placeholder "
    "redacted my-{name} dummy-{name} enter-your-{name}"
).split()
REFERENCES = (
    'os.environ["{NAME}"] os.getenv("{NAME}") process.env.{NAME} config.{name} settings.{NAME} get_{name}() '
    'self._{name} request.headers["{name}"] args.{name} vault.read("{name}") secrets.{NAME} self.load_{name}(path) '
    "next({name}s) $(cat read(path) str Optional[str] input() parse(line) {name}s[0] new_{name}"
).split()
# How a value follows its name: what stands before and after it.
QUOTED = [(" = '", "'"), (' = "', '"'), ('="', '"'), ("='", "'"), ('": "', '"'), (': "', '"')]
UNQUOTED = [("=", ""), (": ", ""), (" = ", ""), (":", "")]
PATHS = ["app/main.py", "config/settings.yml", "web", "docs/readme.md", "tests/test_login.py", "package-lock.json"]


class Maker:
    """Draws values and the text around them."""

    def __init__(self, seed: int = SEED):
        self.draw = random.Random(seed)

    def string(self, signs: str, least: int, most: int) -> str:
        return "".join(self.draw.choices(signs, k=self.draw.randint(least, most)))

    def digest(self) -> str:
        return f"{self.draw.getrandbits(256):064x}"[: self.draw.choice([32, 40, 40, 64])]

    def uuid(self) -> str:
        text = self.digest().ljust(32, "0")
        return "-".join([text[:8], text[8:12], text[12:16], text[16:20], text[20:32]])

    def encoded(self, least: int, most: int) -> str:
        return base64.b64encode(self.draw.randbytes(self.draw.randint(least, most))).decode()

    def words(self, least: int, most: int) -> list[str]:
        return self.draw.choices(PLAIN_WORDS, k=self.draw.randint(least, most))

    def coined(self) -> str:
        """A word that can be spoken but stands in no dictionary."""
        pairs = range(self.draw.randint(2, 4))
        return "".join(self.draw.choice("bcdfglmnprst") + self.draw.choice(["a", "e", "i", "o", "on", "er"]) for _ in pairs)

    def key(self) -> str:
        """A long random key, as services issue them."""
        upper = string.ascii_uppercase + string.digits
        return self.draw.choice(
            [
                lambda: "AKIA" + self.string(upper, 16, 16),
                lambda: self.string(string.ascii_lowercase, 2, 5) + "_" + self.string(LETTERS_AND_DIGITS, 24, 40),
                lambda: self.string(string.ascii_lowercase, 2, 5) + "-" + self.string(LETTERS_AND_DIGITS, 24, 48),
                lambda: "eyJ" + ".".join(self.string(LETTERS_AND_DIGITS, 20, 60) for _ in range(3)),
                lambda: self.string(LETTERS_AND_DIGITS, 20, 44),
            ]
        )()

    def password(self) -> str:
        """A short password of words, digits and other signs."""
        word = self.draw.choice(self.words(1, 1) + [self.string(string.ascii_letters, 3, 9)])
        signs = self.string("!?&#$%*+-./;,@", 0, 2)
        end = self.draw.choice([self.string(LETTERS_AND_DIGITS, 0, 4), *self.words(1, 1)])
        return self.draw.choice([word, word.capitalize()]) + signs + self.string(string.digits, 1, 4) + end

    def name(self, names: list[str]) -> str:
        name = self.draw.choice(OWNERS) + self.draw.choice(names)
        return self.draw.choice([str.lower, str.lower, str.upper])(name)

    def ordinary(self) -> str:
        """A string with digits or inner capitals that stands for something known."""
        words = [self.draw.choice([word, self.coined()]) for word in self.words(2, 4)]
        number = self.string(string.digits, 1, 3)
        return self.draw.choice(
            [
                lambda: self.string(string.digits, 12, 19),
                lambda: self.string(string.ascii_uppercase, 2, 2) + self.string(string.digits, 14, 20),
                lambda: f"{words[0]}{number}.{words[1]}.example.com",
                lambda: f"{words[0]}{number[0]}.example.com",
                lambda: ".".join([*words, self.coined() + number[0], "".join(map(str.capitalize, self.words(2, 3)))]),
                lambda: "/".join(["", *words, f"file{number}.txt"]),
                lambda: words[0] + "".join(map(str.capitalize, [*words[1:], *self.words(1, 2)])),
                lambda: "_".join([*words, number]),
                lambda: f"20{self.string('012', 2, 2)}-0{number[0]}-11T10:{self.string('12345', 2, 2)}:00",
            ]
        )()


def labelled_texts(count: int = 4000, seed: int = SEED) -> list[tuple[str, str, str, str, bool]]:
    """``(before, value, after, path, is_secret)`` of made-up values in their surroundings."""
    make = Maker(seed)
    pick = make.draw.choice

    def credential() -> tuple[str, str, str]:
        kind = make.draw.random()
        if kind < 0.15:
            return "", make.key(), ""
        if kind < 0.25:
            return f"://{pick(make.words(1, 1))}:", pick([make.password(), make.key()]), "@db.example.com/x"
        if kind < 0.35:
            opening, closing = pick([*QUOTED, ("=", "")])
            value = " ".join(make.words(1, 4)) if closing else pick(PLAIN_WORDS)
            return make.name(CREDENTIAL_NAMES) + opening, value, closing
        opening, closing = pick(QUOTED + UNQUOTED + [("?", "&page=2")])
        name = make.name(CREDENTIAL_NAMES)
        before = f"?{name}=" if opening == "?" else name + opening
        value = pick([make.key, make.password, make.digest, make.digest, make.uuid, lambda: make.encoded(15, 48)])()
        return before, value, closing

    def harmless() -> tuple[str, str, str]:
        kind = make.draw.random()
        opening, closing = pick(QUOTED + UNQUOTED + [(" ", "")] * 4)
        if kind < 0.2:
            value = pick([make.digest, make.digest, lambda: make.encoded(20, 64)])()
            return make.name(DIGEST_NAMES) + opening, value, closing
        if kind < 0.28:
            return make.name(ID_NAMES) + opening, make.uuid(), closing
        if kind < 0.42:
            return "", pick([make.digest, make.uuid])(), ""
        if kind < 0.65:
            return pick(["", "", make.name(ID_NAMES) + opening]), make.ordinary(), ""
        name, other = make.name(CREDENTIAL_NAMES), pick(CREDENTIAL_NAMES)
        if kind < 0.8:
            opening, closing = pick(QUOTED + UNQUOTED)
            value = pick(PLACEHOLDERS).format(name=other.replace("_", "-"), NAME=other.upper())
            return name + opening, value, closing
        if kind < 0.92:
            return name + pick([" = ", "=", ": "]), pick(REFERENCES).format(name=other, NAME=other.upper()), ""
        return name.capitalize() + ": ", " ".join([*make.words(1, 3), "required"][-2:]), "."

    found = []
    for number in range(count):
        secret = number % 2 == 0
        before, value, after = credential() if secret else harmless()
        lead = " ".join(make.words(0, 6)) + pick([" ", " ", "\n"])
        tail = pick([" ", "\n"]) + " ".join(make.words(1, 3))
        found.append((lead + before, value, after + tail, pick(PATHS), secret))
    return found
