"""Pattern grammar for detecting abusive clauses, composed from six weighted finite-state transducers.

A transducer reads one symbol per word and emits a symbol and a weight. The first three detect idioms, insults and
threats. The other three reweight each match based on its target, negation and reported speech. Each cue applies only
to the words it governs, and its scope ends with the clause. Weights are multiplied during composition. They are kept
symbolic, as products of a few factors, so that the factor values can be learned from labelled examples.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import cache, reduce

SYMBOLS = range(39)
INSULT, EPITHET, VIOLENCE, RIVALRY, SPLIT_VERB, MENACE, ASSAULT = ABUSIVE = SYMBOLS[:7]
TARGET, OBJECT, YOU_ARE, YOUR, KIN, AUTHOR, STRANGER = SYMBOLS[7:14]
SELF, BYSTANDER, PASTIME, PARTICLE = COMPLEMENTS = SYMBOLS[14:18]
WORD, FILLER, COPULA, ARTICLE, DEFINITE, INTENT, NEGATOR, BELIEF, REPORTER = SYMBOLS[
    18:27
]
JOINER, QUOTE, PAUSE, END = SYMBOLS[27:31]
# Internal symbols, passed between transducers and never assigned to a word. RETRACTION cancels the previous match.
SLUR, VOCATIVE, LIST_MARK, MATCH, RETRACTION = SYMBOLS[31:36]
# Some matches are only confirmed at the end of the clause. These symbols encode both the match and the boundary.
MATCH_BEFORE = dict(zip((JOINER, PAUSE, END), SYMBOLS[36:]))

# English, German, French and Spanish lexicon for each symbol. Unlisted words map to WORD.
WORD_LISTS = {
    INSULT: """clown disgusting dumb dumbest pathetic scum stupid stupidest trash ugliest ugly vermin worthless
        abschaum dumm ordure stupide basura escoria estúpido""",
    # Insults that refer to a person and can therefore be used as a vocative.
    EPITHET: """asshole assholes bastard bastards bitch cretin fool fools idiot idiots imbecile jerk jerks loser
        losers moron morons arschloch dummkopf trottel versager abruti connard crétin imbécile salaud cabrón idiota imbécil""",
    VIOLENCE: "hurt kill murder punch stab strangle erschießen töten umbringen frapper tue tuer golpear matar",
    # Violent verbs that are figurative when their object is followed by a game, a price or a message.
    RIVALRY: "beat destroy shoot",
    PASTIME: """chess cards poker tennis golf football soccer basketball game games race price prices cost quality speed
        email mail message text note link line invite""",
    # Separable verbs that are only violent with a clause-final particle.
    SPLIT_VERB: "bringe knalle schlage steche",
    PARTICLE: "ab tot um",
    # Violent verbs that need no intent marker (MENACE) or have an attached object pronoun (ASSAULT).
    MENACE: "fuck erschieße töte frapperai tuerai golpearé mataré mato",
    ASSAULT: "t'étrangler t'égorger golpearte matarte",
    TARGET: "you du tu toi tú ti usted",
    SELF: "yourself yourselves",
    BYSTANDER: "him ihn",
    # Object pronouns that may precede their verb.
    OBJECT: "dich dir euch te vous os",
    YOU_ARE: "you're bist seid t'es êtes eres sois",
    YOUR: "your dein deine deinen ton ta tes votre vos tus",
    KIN: """face head mouth brain family mother mom father dad wife husband kids children
        familie mutter kinder famille mère gueule familia madre hijos""",
    AUTHOR: "i i'm i've i'd we we're we've ich wir je j'ai nous yo",
    STRANGER: "he she they it who someone somebody everyone everybody people er sie il elle ils él ella ellos",
    FILLER: """so such very too quite just still always ever even also already all now then once of to or like have has
        had do did complete total absolute utter real big little fat old dirty filthy damn fucking go please one whole entire
        sehr echt wirklich doch ja ne très vraiment tellement complètement trop si sale gros espèce de muy tan""",
    COPULA: """am are is was were be been being look sound seem act acting he's she's they're what
        ist sind es n'es est pareces""",
    ARTICLE: "a an ein eine un une una",
    DEFINITE: "the this these those some my our his her their der die das den mein le la les mon el los mi",
    INTENT: "gonna going want wanna i'll we'll will shall would should werde werden vais allons veux voy vamos quiero",
    NEGATOR: """not never nobody aren't isn't weren't don't didn't doesn't won't wouldn't
        nicht nie kein keine pas jamais no nunca""",
    BELIEF: "think thinks thought believe know knew heard mean glaube denke pense crois creo",
    REPORTER: """say says said saying tell tells told wrote writes claimed claims called calling quoted reported shouted
        yelled screamed posted threatened according
        sagte sagt schrieb nannte dit écrit dijo dice llamó""",
    JOINER: "and because while although und weil et parce y porque",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : — but yet however aber mais pero",
    END: ". ! ? 。",
}
# Words with these suffixes are treated as adverbs and map to FILLER.
ADVERB_ENDINGS = ("ly", "mente")

# Maximum number of ordinary words between a verb and its intent marker or object. Fillers are not counted.
MAX_CUE_DISTANCE = 2


class Cue(IntFlag):
    """A symbolic weight, represented as a bit set of its factors."""

    NONE = 0
    AIMED = auto()
    ORDINARY_NOUN = auto()
    NO_VICTIM = auto()
    NO_INTENT = auto()
    DENIED = auto()
    REPORTED = auto()

    def __mul__(self, other: Cue) -> Cue:
        return self | other


# Initial value of each factor, before training.
DEFAULT_CUE_WEIGHTS = {
    "AIMED": 3.0,
    "ORDINARY_NOUN": 0.4,
    "NO_VICTIM": 0.1,
    "NO_INTENT": 1 / 3,
    "DENIED": 0.1,
    "REPORTED": 0.15,
}

Arc = tuple[Hashable, int, Cue | float]
Step = Callable[[Hashable, int], Arc]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer. ``arcs[state][symbol]`` is (next state, output symbol, weight); the start state is 0."""

    arcs: Sequence[Sequence[Arc]]

    @classmethod
    def of(
        cls, start_state: Hashable, step: Step, symbols: range = SYMBOLS
    ) -> Transducer:
        """Build the transition table by evaluating a step function on every reachable state."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            transitions = [step(state, symbol) for symbol in symbols]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in transitions
                ]
            )
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a single transducer equivalent to applying ``other`` to this transducer's output."""

        def step(state: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = other.arcs[state[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.of((0, 0), step, range(len(self.arcs[0])))

    def matches(self, symbols: Iterable[int]) -> list[tuple[int, int]]:
        """Return the abusive word's position and the weight for each match that is not retracted."""
        state, abusive_position, results = 0, 0, []
        for position, symbol in enumerate(symbols):
            abusive_position = position if symbol in ABUSIVE else abusive_position
            state, output, weight = self.arcs[state][symbol]
            if output == MATCH:
                results.append((abusive_position, weight))
            elif output == RETRACTION:
                results.pop()
        return results


def build_clause_transducers() -> list[Transducer]:
    """Build the transducers in the order they are applied."""
    return [
        Transducer.of("opening", _idiom_step),
        Transducer.of(None, _with_deferred_matches(_insult_step)),
        Transducer.of(0, _with_deferred_matches(_threat_step)),
        Transducer.of(((None, None), None), _with_deferred_matches(_target_step)),
        Transducer.of(None, _with_deferred_matches(_negation_step)),
        Transducer.of(
            (None, False, False),
            _with_deferred_matches(_reported_speech_step, is_last=True),
        ),
    ]


@cache
def clause_grammar() -> Transducer:
    """Return the composed grammar, with weights as integer :class:`Cue` bitmasks. It resets after each sentence."""
    first, *rest = build_clause_transducers()
    composed = reduce(
        Transducer.compose, rest, Transducer([arcs[: END + 1] for arcs in first.arcs])
    )
    return Transducer(
        [
            [(next_state, output, int(cues)) for next_state, output, cues in arcs]
            for arcs in composed.arcs
        ]
    )


def _with_deferred_matches(step: Step, is_last: bool = False) -> Step:
    """Wrap a step function to process each ``MATCH_BEFORE`` symbol as a match followed by a clause boundary."""
    boundaries = {symbol: boundary for boundary, symbol in MATCH_BEFORE.items()}

    def wrapped_step(state: Hashable, symbol: int) -> Arc:
        if symbol not in boundaries:
            return step(state, symbol)
        state, _, cue = step(state, MATCH)
        return step(state, boundaries[symbol])[0], MATCH if is_last else symbol, cue

    return wrapped_step


# Each state is a partially matched idiom: "kill"; "I will", "I will kill"; "beat", "beat you", "beat you at"; and
# "bringe", "bringe dich", "bringe dich um". An unlisted symbol ends the idiom.
_IDIOM_TRANSITIONS = {
    "opening": {VIOLENCE: "order", INTENT: "own"},
    "own": {
        COPULA: "own",
        INTENT: "own",
        VIOLENCE: "own violence",
        MENACE: "own violence",
    },
    "rivalry": {TARGET: "rival"},
    "rival": {ARTICLE: "rival", WORD: "rival at"},
    "rival at": {ARTICLE: "rival at"},
    "split": {AUTHOR: "split", OBJECT: "split victim"},
    "split victim": {PARTICLE: "whole"},
}
_IDIOM_START_STATES = {
    AUTHOR: "own",
    RIVALRY: "rivalry",
    SPLIT_VERB: "split",
    PAUSE: "opening",
    END: "opening",
}
# Output for a symbol that completes an idiom. Elsewhere, _DEFAULT_SENSES applies.
_IDIOM_COMPLETIONS = {
    ("order", SELF): MATCH,
    ("own violence", BYSTANDER): OBJECT,
    ("rival", PASTIME): RETRACTION,
    ("rival at", PASTIME): RETRACTION,
    ("split victim", PARTICLE): FILLER,
    **{("whole", boundary): match for boundary, match in MATCH_BEFORE.items()},
}
_DEFAULT_SENSES = {
    RIVALRY: VIOLENCE,
    SPLIT_VERB: WORD,
    SELF: TARGET,
    BYSTANDER: WORD,
    PASTIME: WORD,
    PARTICLE: WORD,
}


def _idiom_step(phrase: str | None, symbol: int) -> Arc:
    """Disambiguate verbs whose meaning depends on the words that follow.

    Commands to self-harm, first-person violence against a third party and separable verbs with their particle count
    as threats. "Beat you at chess" and "shoot you an email" do not.
    """
    output = _IDIOM_COMPLETIONS.get(
        (phrase, symbol), _DEFAULT_SENSES.get(symbol, symbol)
    )
    if symbol not in (FILLER, NEGATOR):
        phrase = (_IDIOM_START_STATES | _IDIOM_TRANSITIONS.get(phrase, {})).get(symbol)
    return (
        phrase,
        output,
        Cue.AIMED if output in (MATCH, *MATCH_BEFORE.values()) else Cue.NONE,
    )


def _insult_step(phrase: str | None, symbol: int) -> Arc:
    """Tag insults, flagging possible ordinary nouns after a determiner ("the trash") but not predicates ("is a clown").

    An epithet directly after a pause is tagged as a possible vocative: "go away, idiot".
    """
    if (phrase, symbol) == ("pause", EPITHET):
        return phrase, VOCATIVE, Cue.NONE
    if symbol in (INSULT, EPITHET):
        return phrase, SLUR, Cue.ORDINARY_NOUN if phrase == "noun" else Cue.NONE
    if symbol in (COPULA, YOU_ARE, TARGET):
        phrase = "address" if symbol == TARGET else "predicate"
    elif symbol in (ARTICLE, DEFINITE, YOUR):
        phrase = (
            "predicate"
            if phrase == "predicate" or (phrase, symbol) == ("address", ARTICLE)
            else "noun"
        )
    elif symbol not in (FILLER, NEGATOR):
        phrase = "pause" if symbol == PAUSE else None
    return phrase, symbol, Cue.NONE


def _threat_step(reach: int, symbol: int) -> Arc:
    """Tag a violent verb as a threat when it closely follows an intent marker: "will hurt"."""
    if symbol == ASSAULT:
        return reach, MATCH, Cue.AIMED if reach else Cue.AIMED * Cue.NO_INTENT
    next_reach = (
        MAX_CUE_DISTANCE + 1
        if symbol == INTENT
        else 0 if symbol in (PAUSE, END) else max(reach - (symbol == WORD), 0)
    )
    return next_reach, MENACE if symbol == VIOLENCE and reach else symbol, Cue.NONE


# Each state is a partially matched second-person phrase: "you", "you are", "you are a", "you are a hopeless";
# "you are lazy", "you are lazy and"; "your"; and "dich", "dich morgen". An unlisted symbol ends the phrase.
_TARGET_TRANSITIONS = {
    None: {},
    "address": {COPULA: "predicate", ARTICLE: "naming"},
    "predicate": {
        COPULA: "predicate",
        ARTICLE: "naming",
        DEFINITE: "naming",
        JOINER: "predicate",
        WORD: "described",
    },
    "naming": {WORD: "qualified", ARTICLE: "naming", JOINER: "predicate"},
    "qualified": {JOINER: "listing", PAUSE: "listing"},
    "described": {JOINER: "listing", PAUSE: "listing"},
    "listing": {
        ARTICLE: "listing",
        JOINER: "listing",
        PAUSE: "listing",
        WORD: "described",
    },
    "owned": {KIN: "address"},
    "victim": {ARTICLE: "victim", WORD: "distant victim"},
    "distant victim": {},
}
_TARGET_START_STATES = {
    TARGET: "address",
    YOU_ARE: "predicate",
    YOUR: "owned",
    OBJECT: "victim",
}
_SECOND_PERSON_STATES = ("address", "predicate", "naming", "qualified")
# Transitions for an insult that precedes its target: "idiot", "idiot you", "idiot you are".
_INVERSION_TRANSITIONS = {
    "fronted": {TARGET: "addressed", YOU_ARE: "due"},
    "addressed": {COPULA: "due", YOU_ARE: "due"},
}


def _target_step(state: tuple[tuple, str | None], symbol: int) -> Arc:
    """Extend :func:`_adjacent_target_step` with three patterns that count as targeted only at the end of a clause.

    These are coordinated predicates ("you are lazy and stupid"), fronted insults ("what an idiot you are") and
    vocatives. If the clause continues, as in "you are right and stupid mistakes happen", the insult is not targeted.
    """
    adjacent_state, pending = state
    next_state, output, cue = _adjacent_target_step(
        adjacent_state, SLUR if symbol == VOCATIVE else symbol
    )
    if pending == "due" and symbol in MATCH_BEFORE:
        return (next_state, None), MATCH_BEFORE[symbol], Cue.AIMED
    if symbol in (SLUR, VOCATIVE) and adjacent_state[0] not in _SECOND_PERSON_STATES:
        return (
            (
                next_state,
                (
                    "due"
                    if symbol == VOCATIVE or adjacent_state[0] == "listing"
                    else "fronted"
                ),
            ),
            output,
            cue,
        )
    if symbol in (JOINER, PAUSE) and next_state[0] == "listing":
        output = LIST_MARK
    return (
        (next_state, _INVERSION_TRANSITIONS.get(pending, {}).get(symbol)),
        output,
        cue,
    )


def _adjacent_target_step(state: tuple[str | None, Cue | None], symbol: int) -> Arc:
    """Mark as targeted any insult describing the reader and any violent verb whose object is the reader or their kin.

    When the target may still follow, as in "hurt you" or "your stupid face", the weight is held in ``pending_cue``.
    """
    phrase, pending_cue = state
    if symbol == SLUR:
        cue = Cue.AIMED if phrase in _SECOND_PERSON_STATES else Cue.NONE
        return (phrase, Cue.AIMED if phrase == "owned" else None), MATCH, cue
    if symbol in (MENACE, VIOLENCE):
        cue = Cue.AIMED if symbol == MENACE else Cue.AIMED * Cue.NO_INTENT
        if phrase in ("victim", "distant victim"):
            return (None, None), MATCH, cue
        return (
            ((None, cue), MATCH, Cue.NO_VICTIM)
            if symbol == MENACE
            else ((None, cue), symbol, Cue.NONE)
        )
    next_phrase = (
        phrase
        if symbol in (FILLER, NEGATOR, INTENT)
        else (_TARGET_TRANSITIONS[phrase] | _TARGET_START_STATES).get(symbol)
    )
    if pending_cue and next_phrase in ("address", "victim"):
        return (next_phrase, None), MATCH, pending_cue
    return (
        (next_phrase, pending_cue if symbol in (FILLER, ARTICLE, YOUR) else None),
        symbol,
        Cue.NONE,
    )


def _negation_step(scope: str | None, symbol: int) -> Arc:
    """Flag matches within a negator's predicate. Any other verb or noun ends the scope; a second negator cancels it.

    An article extends the scope over an adjective, and a reporting verb over its object. After "you", negation is
    suspended until a predicate follows, because "you idiot" is a vocative and "aren't you an idiot" is a question.
    """
    cue = Cue.DENIED if symbol == MATCH and scope in ("denying", "roomy") else Cue.NONE
    if symbol == NEGATOR:
        return None if scope else "denying", symbol, cue
    if not scope or symbol in (JOINER, LIST_MARK, PAUSE, END):
        return None, symbol, cue
    if symbol in (WORD, TARGET):
        scope = (
            "denying" if scope == "roomy" else "suspended" if symbol == TARGET else None
        )
    elif (
        symbol in (REPORTER, BELIEF)
        or symbol in (ARTICLE, DEFINITE)
        and scope != "suspended"
    ):
        scope = "roomy"
    elif symbol in (COPULA, INTENT):
        scope = "denying"
    return scope, symbol, cue


def _reported_speech_step(state: tuple[str | None, bool, bool], symbol: int) -> Arc:
    """Flag matches inside quotation marks or in speech attributed to someone other than the author.

    Reported speech ends with its clause. It continues past "and" only if it already contains a match and the author
    is not mentioned. It also spans a list of predicates, up to the next subject.
    """
    report_state, is_quoted, is_author = state
    cue = Cue.REPORTED if symbol == MATCH and (report_state or is_quoted) else Cue.NONE
    if symbol == REPORTER and not is_author:
        report_state = "announced"
    elif symbol in (QUOTE, END) or symbol == PAUSE and report_state != "announced":
        report_state = None
    elif symbol == JOINER:
        report_state = "joined" if report_state == "abusive" else None
    elif symbol == LIST_MARK:
        report_state = report_state and "listed"
    elif report_state == "joined" and symbol in (AUTHOR, INTENT):
        report_state = None
    elif report_state == "listed" and symbol != MATCH:
        report_state = report_state if symbol in (WORD, FILLER, ARTICLE) else None
    elif report_state:
        report_state = (
            "abusive"
            if symbol == MATCH or report_state in ("abusive", "joined")
            else "running"
        )
    is_new_subject = symbol in (
        STRANGER,
        TARGET,
        YOUR,
        ARTICLE,
        DEFINITE,
        BELIEF,
        REPORTER,
        JOINER,
        PAUSE,
        END,
    )
    is_author = (
        symbol == AUTHOR or is_author and not is_new_subject and symbol != LIST_MARK
    )
    return (
        (report_state, symbol != END and is_quoted != (symbol == QUOTE), is_author),
        symbol,
        cue,
    )
