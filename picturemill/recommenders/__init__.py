"""Image recommenders. The ``favorites`` input is unique on ``(user_id, image_id)`` and is scanned multiple times."""

LIST_LENGTH = 10
# Floating-point sums depend on summation order, so round scores to this many decimals before comparing them.
SCORE_DECIMALS = 9
