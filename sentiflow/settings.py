"""Fixed settings of the classifier's input format."""

# Class ids and their canonical label names, in id order.
CLASS_NAMES = ("negative", "neutral", "positive")
NUM_CLASSES = len(CLASS_NAMES)

# Special token ids of the vocabulary: start, padding, end and unknown.
START_ID = 0
PAD_ID = 1
END_ID = 2
UNK_ID = 3

# Content tokens kept per text; with the start and end ids a sequence holds at most 32 ids.
MAX_TOKENS = 30

# A token is a maximal run of characters other than space, tab, line feed and carriage return.
TOKEN_PATTERN = r"[^ \t\n\r]+"
WHITESPACE_CLASS = r"[ \t\n\r]"

# Examples per published message.
BATCH_SIZE = 4

# Adam defaults and the linear warm-up / decay schedule of fine-tuning.
LEARNING_RATE = 5e-5
WARMUP_STEPS = 50
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-8

# Topic names are "<prefix>.<unit>.<split>".
TOPIC_PREFIX = "coursefb"
MAIN_UNIT = "main"


def topic_name(split: str, unit: str = MAIN_UNIT) -> str:
    """Topic that carries one split of one course unit."""
    return f"{TOPIC_PREFIX}.{unit}.{split}"
