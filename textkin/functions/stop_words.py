"""English stop word lists."""

# The 102 stop words removed before shingling, in alphabetical order.
SHINGLE_STOP_WORDS = tuple("""
    a about above after again against all am an and any are as at be because been before being
    below between both but by can did do does down during each few for from further had has have
    he her here his i if in into is it its just me mine more most my no nor not of off on once
    only or other our ours out over own same she so some such than that the their them then there
    these they this those through to too under until up very was we were while will with you your
    yours
    """.split())

# Additional stop words removed from word sets. Together with the list above, excluding "mine",
# they match Spark ML's English list minus its contractions, which the tokenizer never produces.
_EXTRA_STOP_WORDS = """
    cannot could doing don having hers herself him himself how itself myself now ought ourselves
    s should t theirs themselves what when where which who whom why would yourself yourselves
    """.split()

WORD_SET_STOP_WORDS = tuple(
    sorted({*SHINGLE_STOP_WORDS, *_EXTRA_STOP_WORDS} - {"mine"})
)
