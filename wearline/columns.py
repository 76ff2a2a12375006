"""Column names of the fleet data model."""

SETTING_COLUMNS = ["opset1", "opset2", "opset3"]
SENSOR_COLUMNS = [f"sensor{sensor_id}" for sensor_id in (2, 3, 4, 7, 8, 11, 12, 15, 20)]
CHANNEL_COLUMNS = [*SETTING_COLUMNS, *SENSOR_COLUMNS]

# Model input features for one cycle. Windows and model weights use this column order.
INPUT_COLUMNS = ["cycle_no", *CHANNEL_COLUMNS]
WINDOW_LENGTH = 25

# The sensors most correlated with wear; the default inputs to the health indicator.
WEAR_SENSOR_COLUMNS = ["sensor4", "sensor7", "sensor11", "sensor12", "sensor20"]

# Engine IDs are not unique across datasets and splits, so the engine key needs all three columns.
SUBFLEET_KEYS = ["dataset_id", "split"]
ENGINE_KEYS = [*SUBFLEET_KEYS, "engine_id"]
CYCLE_KEYS = [*ENGINE_KEYS, "cycle_no"]

MODEL_KEYS = ["model_name"]
PREDICTION_KEYS = [*MODEL_KEYS, *CYCLE_KEYS]
