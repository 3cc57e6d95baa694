"""Operations for preparing language-model training text: filtering, deduplication, cleaning and mixing."""
