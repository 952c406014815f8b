import os

LIB = os.path.join(os.path.dirname(__file__), "..", "quotelake")


def sql(relative: str) -> str:
    with open(os.path.join(LIB, relative)) as fh:
        return fh.read()
