from clickflow.session import local_path, new_location, shared_dir
from clickflow.sources.topic import kafka_options
from clickflow.streaming.jobs import trigger_options


def test_kafka_options_with_credentials():
    # Made-up endpoint and credentials for the test.
    opts = kafka_options("broker.example:9092", "clicks", "latest", group_id="g1",
                         username="user", password="secret")
    assert opts["subscribe"] == "clicks"
    assert opts["startingOffsets"] == "latest"
    assert opts["failOnDataLoss"] == "false"
    assert opts["kafka.group.id"] == "g1"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user"' in opts["kafka.sasl.jaas.config"]


def test_kafka_options_default_to_the_whole_topic():
    opts = kafka_options("b:9092", "clicks")
    assert opts["startingOffsets"] == "earliest"
    assert "kafka.security.protocol" not in opts


def test_trigger_options():
    assert trigger_options(None) == {}
    assert trigger_options("available_now") == {"availableNow": True}
    assert trigger_options("once") == {"once": True}
    assert trigger_options("continuous:1 second") == {"continuous": "1 second"}
    assert trigger_options("20 seconds") == {"processingTime": "20 seconds"}


def test_locations_live_in_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = new_location(spark, "x"), new_location(spark, "x")
    assert a.startswith(base) and b.startswith(base) and a != b
    assert not local_path("file:/tmp/x").startswith("file:")
