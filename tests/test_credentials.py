"""The credential scan. All settings below are made up for the tests and hold no real secret."""

from __future__ import annotations

import pytest

from changeflow.operators.credentials import scan_secrets
from tests.rows import collect, make_df

EXPECTED_FINDINGS = {
    b"Endpoint=sb://broker.invalid/;SharedAccessKeyName=send;SharedAccessKey=made-up": "1,3",
    b"SHAREDACCESSSIGNATURE made-up; Kafka.SASL.JAAS.CONFIG": "2,5,6",
    b"x" * 200_000 + b"sastoken": "8",
    b"\xf0\x9fAccountKey\xc2\xa0\n=": "4",
    b"\xffCLIENT_SECRET \xe2sas-token": "7,8",
}
HARMLESS_BODIES = [
    b"credential=managedidentity",
    b"SharedAccessKeyName=send; kafka_sasl; client secret; client__secret",
    b"sas\xfftoken",
    rb"sas\u005ftoken",
    "Account\N{KELVIN SIGN}ey=".encode(),
    None,
]


@pytest.fixture(params=["en", "tr"])
def locale(spark, request):
    """Run the test under the English and Turkish locales. In Turkish, `I` does not lowercase to `i`."""
    locale_class = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class(request.param))
    yield
    locale_class.setDefault(original_locale)


def test_scan_secrets_is_case_insensitive_and_handles_arbitrary_bytes(spark, locale):
    settings = [*EXPECTED_FINDINGS, *HARMLESS_BODIES]
    df = make_df(
        spark,
        "line int, setting binary",
        [{"line": n, "setting": text} for n, text in enumerate(settings)],
    )
    expected = [
        {"line": n, "matched_patterns": patterns}
        for n, patterns in enumerate(EXPECTED_FINDINGS.values())
    ]
    assert collect(scan_secrets(df, "setting"), "line") == expected
