"""Gazetteers used by the PII labelers, covering English, French, German and Spanish text."""

# Honorifics.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora".split()

# Common given names that are not also everyday words.
GIVEN_NAMES = """
    Alejandro Alice Andrew Antoine Barbara Camille Carlos Carmen Charles Christopher Claire Daniel David Elizabeth Emily
    Emma Francisco François Friedrich George Giulia Isabel Jacques James Jane Javier Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Klaus Laura Linda Lucía Lukas Manuel Margaret Maria María Marie Mary Matthew Michael
    Mohammed Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William Wolfgang
""".split()

# Common family names.
SURNAMES = """
    Anderson Becker Bernard Brown Chen Davis Dubois Dupont Durand Fernández Fischer Garcia García González Hoffmann
    Johnson Jones Khan Kim Lee Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Petit
    Rodriguez Rodríguez Rossi Sánchez Schmidt Schneider Singh Smith Taylor Thompson Wagner Wang Weber Williams Wilson
""".split()

# Street name suffixes.
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road Street Terrace".split()
)

# Words indicating that a name refers to a place or an organisation.
INSTITUTION_WORDS = """
    Airport Avenue Bank Bridge College Company Corporation Foundation Hospital Inc Institute Library Ltd Museum Park
    Road School Square Street University
""".split()

# Issuer prefixes of the major card networks, and API key prefixes of common services.
CARD_PREFIXES = "34 37 4 51 52 53 54 55 6011 65".split()
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Context keywords that indicate each kind of PII.
CUES = {
    "email": "contact correo courriel e-mail email mail write".split(),
    "ip": "address client from host ip login".split(),
    "card": "account amex card carte karte konto mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone".split(),
    "iban": "account bank compte cuenta iban konto transfer".split(),
    "ssn": "security social ssn".split(),
    "birth_date": "birth birthday born dob geboren nacido nacimiento naissance".split(),
    "address": "address deliver lives moved resides ship".split(),
    "person": "called contact customer dear name named patient regards signed sincerely".split(),
    "secret": "api_key apikey authorization bearer key passwd password secret token".split(),
}

# Context keywords that indicate a non-personal number or code.
NEGATIVE_CUES = """
    build checksum commit digest doi invoice isbn md5 order release revision section serial sha1 sha256 sku timestamp
    tracking version
""".split()
