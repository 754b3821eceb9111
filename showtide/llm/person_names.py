"""Common given names and synthetic name parts, by script and gender, for detecting and pseudonymizing person names."""

from itertools import product

TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sr Sra".split()
)

GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Charlotte Chloé Claire Clara Elena Elizabeth Emily Emma Hannah Isabel Jane
        Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia Petra
        Sabine Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Andreas Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José Joseph Juan
        Jürgen Klaus Louis Lukas Manuel Matthew Michael Miguel Nicolas Pablo Paul Peter Philippe Pierre Richard Robert
        Stefan Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}

# Synthetic given names, used when every common name belongs to a real person in the corpus. Each generated list is
# at least as long as its counterpart in `GIVEN_NAMES`.
_GIVEN_STEMS = {
    "Latin": "Al Bel Cor Dar Flor Jul Lor Mar Ros Val".split(),
    "Cyrillic": "Вел Добр Люб Мил Рад Свет".split(),
    "Greek": "Αριστ Θε Καλλ Κλε Φιλ".split(),
}
_GIVEN_ENDINGS = {
    ("Latin", "female"): "ella etta iana ina issa".split(),
    ("Latin", "male"): "ando bert ian ius win".split(),
    ("Cyrillic", "female"): "омира ослава".split(),
    ("Cyrillic", "male"): "омир ослав".split(),
    ("Greek", "female"): "οδώρα ονίκη".split(),
    ("Greek", "male"): "όδωρος οκλής".split(),
}
FALLBACK_GIVEN_NAMES = {
    script_gender: [
        stem + ending for stem in _GIVEN_STEMS[script_gender[0]] for ending in endings
    ]
    for script_gender, endings in _GIVEN_ENDINGS.items()
}

# A synthetic surname is a stem and an ending, with as many syllables in between as needed to keep pseudonyms unique.
SURNAME_STEMS = {
    "Latin": "Ald Ash Bram Brent Cald Dun Elm Fair Glen Hart Holl Kings Lang Marl North Oak Pem Rad Stan Wick".split(),
    "Cyrillic": "Берез Ветр Гром Дуб Журавл Звон Клен Лист Мороз Озер Полян Сокол Туман Холм".split(),
    "Greek": "Αλεξ Ανδρ Βασιλ Γιανν Δημητρ Ζαφειρ Λαμπρ Μαρκ Νικολ Πετρ Σταυρ Χριστ".split(),
}
SURNAME_ENDINGS = {
    (
        "Latin",
        "any",
    ): "berg bourne brook bury by combe croft dale field ford ham ley mann mont stead ton wood".split(),
    ("Cyrillic", "female"): "ова ина ская".split(),
    ("Cyrillic", "male"): "ов ин ский".split(),
    ("Greek", "female"): "άκη ίδου οπούλου".split(),
    ("Greek", "male"): "άκης ίδης όπουλος".split(),
}
_VOWELS_AND_CONSONANTS = {
    "Latin": ("aeiou", "bdfgklmnrstv"),
    "Cyrillic": ("аеиоу", "бвгдклмнрст"),
    "Greek": ("αειο", "γδκλμνπρστ"),
}
SYLLABLES = {
    script: list(map("".join, product(*letter_groups)))
    for script, letter_groups in _VOWELS_AND_CONSONANTS.items()
}

# Matches feminine surname endings in scripts with gendered surnames (Cyrillic and Greek).
FEMININE_ENDING_PATTERN = "[аяαάηήυύ]$"
