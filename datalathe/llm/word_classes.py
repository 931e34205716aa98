"""Context-independent classification of capitalised words by word list lookup, falling back to suffix matching."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Common given names in several languages, excluding those that are also everyday English words.
GIVEN_NAMES = """
    adam ahmed aisha alan albert alejandro alexander alice amanda amy andrea andreas andrew angela anna anne anthony
    antonio arthur barbara benjamin brian camille carlos carmen carol catherine charles charlotte chloe christian
    christine christopher claire claudia daniel david deborah dennis diana diego dmitri donald dorothy edward elena
    elizabeth emily emma eric fatima fernando francesca francisco françois gabriel gary george giovanni giulia gregory
    hannah hans hassan helen henry hiroshi ibrahim isabel isabelle ivan jacob jacques james jane janet jason javier jean
    jeffrey jennifer jessica joan john jonathan jorge josé joseph joshua juan julia julie jürgen karen katherine kenneth
    kevin klaus laura linda lisa louis lucas lucy luis manuel marco margaret maria marie martha martin mary matthew
    melissa michael michelle miguel mohammed monika nancy natalia nathalie nicholas nicolas nicole noah olga oliver
    olivia omar pablo patricia patrick paul pedro peter philippe pierre priya rachel rahul rebecca richard robert ronald
    ruth ryan sabine samuel sandra sarah scott sergei sharon simon sofia sophie stefan stephanie stephen steven susan
    teresa thomas timothy ursula victoria vincent walter william wolfgang yuki yusuf
    """.split()
# Common family names.
FAMILY_NAMES = """
    adams allen bailey baker bauer becker bennett bernard campbell carter chen clark collins cooper davies davis dubois
    durand edwards evans ferrari fischer flores garcia harris hughes ivanov jones kelly khan kim koch kumar laurent lee
    lefebvre leroy lewis liu meyer miller mitchell moore moreau moreno morgan morris müller murphy nguyen novak parker
    patel phillips reyes richter rivera roberts rogers romero rossi ruiz santos sato schmidt schneider schulz sharma
    silva singh smith stewart sullivan suzuki tanaka taylor torres turner wagner walker wang weber williams wright zhang
    """.split()
# Nouns for roles, organisations, places and dates, which are often capitalised but are not person names.
COMMON_NOUNS = """
    academy accounts admin agency airport all applicant april association august bank bay board bridge castle center
    centre church city client club colleague colleagues college committee company corporation council county court
    customer customers december department desk director editor everyone february foundation friday friend friends
    gallery group guest hall help hospital hotel house inc institute island january july june lake library ltd madam
    manager march market member members ministry monday mount museum national new north november october office park
    partner police policy press reader resources river sales saturday school september service services sir society
    south square staff station student students sunday support team thursday tuesday union university user valley
    visitor wednesday world
    """.split()
# Suffixes typical of family names, and of abstract nouns and adjectives.
FAMILY_NAME_SUFFIXES = "akis berg chuk elli enko escu etti ez mann ova ovic sen ska ski sky son stein".split()
NOUN_SUFFIXES = "ance ence heit ical ics ies ing ity keit ment ness ogy schaft ship sion tion tions ung ungen".split()

(
    UNCAPITALISED,
    GIVEN_NAME,
    FAMILY_NAME,
    ORDINARY_NOUN,
    LIKE_FAMILY_NAME,
    LIKE_NOUN,
    UNKNOWN,
) = range(7)
CLASS_COUNT = UNKNOWN + 1


def classify_words(words: pa.Array) -> np.ndarray:
    """Return the class id of each word."""
    capitalised = np.flatnonzero(pc.utf8_is_title(words).to_numpy(zero_copy_only=False))
    lowercased = pc.utf8_lower(words.take(capitalised))
    classes = np.full(len(words), UNCAPITALISED, np.int32)
    conditions = {
        GIVEN_NAME: pc.is_in(lowercased, pa.array(GIVEN_NAMES)),
        FAMILY_NAME: pc.is_in(lowercased, pa.array(FAMILY_NAMES)),
        ORDINARY_NOUN: pc.is_in(lowercased, pa.array(COMMON_NOUNS)),
        LIKE_FAMILY_NAME: pc.match_substring_regex(
            lowercased, f"...(?:{'|'.join(FAMILY_NAME_SUFFIXES)})$"
        ),
        LIKE_NOUN: pc.match_substring_regex(
            lowercased, f"...(?:{'|'.join(NOUN_SUFFIXES)})$"
        ),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    classes[capitalised] = np.select(masks, list(conditions), default=UNKNOWN)
    return classes
