"""Operations for preparing text corpora for language-model training."""
