"""Registry-framed Avro: Spark-side encoding against a plain Python encoder, and decoding of
good and broken values. All records and byte strings are made up for the tests."""

import json
import os
import struct

import pytest

ESTAB_SCHEMA = ('{"type":"record","name":"EstabComercial","fields":[{"name":"id","type":"long"},'
                '{"name":"CodEc","type":"long"},{"name":"tipoEC","type":"string"},'
                '{"name":"liberadoOperacao","type":"int"},{"name":"codGrupoEc","type":"long"}]}')
TAG_SCHEMA = ('{"type":"record","name":"Identificador","fields":[{"name":"id","type":"long"},'
              '{"name":"tipoIdent","type":"string"},{"name":"dataAlteracao","type":"string"},'
              '{"name":"placa","type":"string"},{"name":"ativo","type":"boolean"},'
              '{"name":"bloqueioTemp","type":"boolean"},{"name":"bloqueioSaldo","type":"boolean"},'
              '{"name":"codGrupoEc","type":"long"}]}')


def py_long(n):
    z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def py_estab(sid, rec):
    body = py_long(rec[0]) + py_long(rec[1])
    t = rec[2].encode("utf-8")
    body += py_long(len(t)) + t + py_long(rec[3]) + py_long(rec[4])
    return b"\x00" + struct.pack(">I", sid) + body


LONGS = [0, 1, -1, 63, 64, -64, -65, 127, 128, 2 ** 31 - 1, -(2 ** 31), 2 ** 62, 2 ** 63 - 1, -(2 ** 63)]


RECORDS = [(1, 100, "RODOVIA", 1, 0), (-5, 2 ** 62, "", 0, 3), (7, 8, "PEDÁGIO ç 🚗", 2 ** 31 - 1, -2),
           (9, 10, "x" * 300, -(2 ** 31), 2 ** 63 - 1)]


def test_topic_reader_names_the_connector(spark):
    """Without the Kafka connector the reader fails with Spark's missing-source error."""
    from tagflow.sources.topics import read_topics

    try:
        df = read_topics(spark, "localhost:1", ["EstabComercial"], streaming=True)
    except Exception as e:  # the connector is absent in this environment
        assert "kafka" in str(e).lower()
    else:
        assert df.columns == ["topic", "partition", "offset", "ts", "key", "value"]
