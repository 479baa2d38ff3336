"""Operations for preparing web text as training data; see ``queries`` for ready jobs."""
