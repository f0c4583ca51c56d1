import pandas as pd


def frame(df, cols=None) -> pd.DataFrame:
    """A Spark DataFrame as pandas, with nullable integers and sorted rows."""
    pdf = df.toPandas()
    if cols:
        pdf = pdf[cols]
    return normalize(pdf)


def normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        if pd.api.types.is_integer_dtype(pdf[c]) or pd.api.types.is_float_dtype(pdf[c]):
            if pdf[c].dropna().apply(lambda x: float(x).is_integer()).all():
                pdf[c] = pdf[c].astype("Int64")
        elif pdf[c].dtype == object:
            pdf[c] = pdf[c].astype(object).where(pdf[c].notna(), None)
    return pdf.sort_values(list(pdf.columns), kind="stable", na_position="first").reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame):
    a = normalize(actual)
    e = normalize(expected[list(actual.columns)])
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    pd.testing.assert_frame_equal(a, e, check_dtype=False)
