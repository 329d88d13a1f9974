"""Common given names, titles, street types and letters for PII detection and surrogate values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from orderloom.errors import InvalidArgument

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Given names keyed by script and typically associated gender.
GIVEN_NAMES = {
    (
        "Latin",
        "feminine",
    ): """
        Alice Ana Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Giulia
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie
        Mary Monika Olivia Patricia Priya Sarah Sofia Sophie Susan
    """.split(),
    (
        "Latin",
        "masculine",
    ): """
        Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego François Hans Jacques James
        Javier João John José Joseph Juan Klaus Luis Marco Matthew Michael Miguel Paul Pedro Peter
        Pierre Rahul Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "feminine",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    """.split(),
    (
        "Cyrillic",
        "masculine",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей
    """.split(),
    (
        "Greek",
        "feminine",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "masculine",
    ): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that precede a name. They are not replaced.
TITLES = "Dr Dra Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()

# Self-introduction phrases that precede a name. They are not replaced.
INTRODUCTIONS = (
    "my name is",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "meu nome é",
    "меня зовут",
)

# Street types, grouped by their position in an address. Surrogates preserve them.
STREETS_AFTER_NAME = (
    "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street Terrace".split()
)
STREETS_BEFORE_NAME = (
    "Avenida Avenue Boulevard Calle Rua Rue avenue boulevard rue".split()
)
STREET_ENDINGS = "allee gasse strasse straße weg".split()
STREET_PARTICLES = "da das de del des do dos du la".split()

# Surname suffixes that indicate gender. Surrogates preserve them.
GENDERED_ENDINGS = """
    ов ова ев ева ин ина ский ская ος ου ης ας ski ska cki cka ová dóttir sson
""".split()

# Consonants and vowels per script, used to generate synthetic words.
LETTERS = {
    "Latin": ("bcdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгджзклмнпрстфш", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιου"),
}


def flatten_name_pools(pools: NamePools) -> list[str]:
    """Validate that the pools can be permuted and return all their given names as one list."""
    names = [name for pool in pools.values() for name in pool]
    if min(map(len, pools.values()), default=0) < 2 or len(set(names)) < len(names):
        raise InvalidArgument(
            "a pool needs two given names or more, and no name may come twice"
        )
    if not all(name.isalpha() and name.istitle() for name in names):
        raise InvalidArgument("a given name is one capitalised word")
    return names
