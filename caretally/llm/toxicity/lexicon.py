"""Tokenize text into grammar symbols and extract abusive clauses."""

import re
from collections.abc import Iterator, Mapping
from functools import cached_property

import ahocorasick

from caretally.llm.toxicity.grammar import (
    RUDENESS_WEIGHTS,
    Symbol,
    compute_clause_weights,
)

# English words and punctuation by symbol. Insults in other languages are learned from labels.
_ENGLISH_WORDS_BY_SYMBOL = {
    Symbol.INSULT: "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jackass moron morons "
    "nitwit scumbag",
    Symbol.SLIGHT: "clown coward creep disgusting dumb filth fool freak garbage jerk liar loser losers pathetic pig "
    "scum stupid trash ugly useless vermin worthless",
    Symbol.HARM: "choke hurt kill lynch murder punch shoot stab strangle torture",
    Symbol.INTENT: "going gonna shall should wanna want will",
    Symbol.TARGET: "he her him she them they u ya you your yourself yourselves",
    Symbol.SPEAKER: "i we",
    Symbol.BELIEF: "believe call consider mean say saying suggest think thought",
    Symbol.LINK: "a absolute all am an and are be being big complete is just little of real really so such the to "
    "total totally utter very was were",
    Symbol.NEGATION: "cannot hardly neither never no nobody nor not",
    Symbol.REPORT: "called calling claimed quoted reported said says shouted testified told wrote yelled",
    Symbol.QUOTE: '" « » “ ” „',
    Symbol.PAUSE: ", : but",
    Symbol.STOP: "! . ; ?",
}
ENGLISH_VOCABULARY = {
    word: symbol
    for symbol, words in _ENGLISH_WORDS_BY_SYMBOL.items()
    for word in words.split()
}

# A term ending in this wildcard is a stem and matches every word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = range(8, 2, -1)
_CONTRACTIONS = {
    "’": "'",
    "won't": "will not",
    "n't": " not",
    "'ll": " will",
    "'re": " are",
    "'s": " is",
}
_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|[\"«»“”„,:!.;?]")
_PARAGRAPH_BREAK_PATTERN = re.compile(r"\n[^\S\n]*\n")


class Lexicon:
    """Maps lowercase words and stems to grammar symbols. Unknown words map to ``Symbol.WORD``."""

    def __init__(self, classes: Mapping[str, Symbol]):
        self.classes = dict(classes)

    def abusive_clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield each clause that the grammar matches, lowercased, with its weight.

        A clause can span a line break, since text may be wrapped, but not a blank line.
        """
        for paragraph in self._suspect_paragraphs(text.lower()):
            for contraction, expansion in _CONTRACTIONS.items():
                paragraph = paragraph.replace(contraction, expansion)
            tokens = list(_TOKEN_PATTERN.finditer(paragraph))
            for first, last, weight in compute_clause_weights(
                self._symbol(token[0]) for token in tokens
            ):
                yield paragraph[tokens[first].start() : tokens[last].end()], weight

    def _symbol(self, token: str) -> Symbol:
        for term in (
            token,
            *(
                token[:length] + STEM_WILDCARD
                for length in STEM_LENGTHS
                if length <= len(token)
            ),
        ):
            if term in self.classes:
                return self.classes[term]
        return Symbol.WORD

    def _suspect_paragraphs(self, text: str) -> Iterator[str]:
        """Yield the paragraphs that contain a trigger term, since the grammar cannot match without one."""
        for paragraph in (
            _PARAGRAPH_BREAK_PATTERN.split(text) if len(self._triggers) else ()
        ):
            if any(self._triggers.iter(paragraph)):
                yield paragraph

    @cached_property
    def _triggers(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term, symbol in self.classes.items():
            if symbol in RUDENESS_WEIGHTS or symbol is Symbol.HARM:
                automaton.add_word(term.removesuffix(STEM_WILDCARD))
        automaton.make_automaton()
        return automaton
