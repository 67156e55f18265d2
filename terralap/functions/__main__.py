"""Lets ``python -m terralap.functions`` rebuild the function jar."""

from terralap.functions.build import build_jar

if __name__ == "__main__":
    print(build_jar())
