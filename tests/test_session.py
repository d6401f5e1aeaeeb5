from heatwatch.session import scale_conf


def test_scale_conf_grows_with_input():
    small = scale_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 * (1 << 40), cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
