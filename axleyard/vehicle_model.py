"""The vehicle schema: a hub table and ten branches, each linking it to a configuration type."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Branch:
    """A configuration type, with its bridge table and configuration view."""

    name: str
    bridge: str
    config_key: str
    view: str
    columns: tuple[str, ...]


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Table, view and column names of the vehicle dataset, as used by deliveries and consumers.
WIDE_TABLE = "FULL_VEHICLE"
VEHICLE_VIEW = "VIEW_VEHICLES"
VEHICLE_COLUMNS = _split_names(
    """base_vehicle_id sub_model_id region_id make_id model_id year_id
    make model year sub_model region"""
)
BRANCHES = (
    Branch(
        name="bed",
        bridge="VEHICLETOBEDCONFIG",
        config_key="bedconfigid",
        view="VIEW_BED_CONFIGS",
        columns=_split_names("bed_length_id bed_type_id bed_length bed_type"),
    ),
    Branch(
        name="body",
        bridge="VEHICLETOBODYSTYLECONFIG",
        config_key="bodystyleconfigid",
        view="VIEW_BODY_STYLE_CONFIGS",
        columns=_split_names("body_num_doors_id body_type_id body_num_doors body_type"),
    ),
    Branch(
        name="drive",
        bridge="VEHICLETODRIVETYPE",
        config_key="drivetypeid",
        view="VIEW_DRIVE_CONFIGS",
        columns=_split_names("drive_type"),
    ),
    Branch(
        name="mfr_body",
        bridge="VEHICLETOMFRBODYCODE",
        config_key="mfrbodycodeid",
        view="VIEW_MFR_BODY_CODE_CONFIGS",
        columns=_split_names("mfr_body_code"),
    ),
    Branch(
        name="wheelbase",
        bridge="VEHICLETOWHEELBASE",
        config_key="wheelbaseid",
        view="VIEW_WHEEL_BASE_CONFIGS",
        columns=_split_names("wheel_base wheel_base_metric"),
    ),
    Branch(
        name="brake",
        bridge="VEHICLETOBRAKECONFIG",
        config_key="brakeconfigid",
        view="VIEW_BRAKE_CONFIGS",
        columns=_split_names(
            """front_brake_type_id rear_brake_type_id brake_system_id brake_abs_id
            front_brake_type rear_brake_type brake_system brake_abs"""
        ),
    ),
    Branch(
        name="engine",
        bridge="VEHICLETOENGINECONFIG",
        config_key="engineconfigid",
        view="VIEW_ENGINE_CONFIGS",
        columns=_split_names(
            """engine_base_id engine_designation_id engine_vin_id valves_id
            fuel_delivery_config_id aspiration_id cylinder_head_type_id fuel_type_id
            ignition_system_type_id engine_mfr_id engine_version_id power_output_id
            engine_liter engine_cc engine_cid engine_cylinders engine_block_type
            engine_bore_in engine_bore_metric engine_stroke_in engine_stroke_metric
            engine_designation engine_vin valves horse_power kilowatt_power
            fuel_delivery_type fuel_delivery_sub_type fuel_system_control_type fuel_system_design
            aspiration cylinder_head_type fuel_type ignition_system_type engine_mfr
            engine_version"""
        ),
    ),
    Branch(
        name="spring",
        bridge="VEHICLETOSPRINGTYPECONFIG",
        config_key="springtypeconfigid",
        view="VIEW_SPRING_TYPE_CONFIGS",
        columns=_split_names(
            "front_spring_type_id rear_spring_type_id front_spring_type rear_spring_type"
        ),
    ),
    Branch(
        name="steering",
        bridge="VEHICLETOSTEERINGCONFIG",
        config_key="steeringconfigid",
        view="VIEW_STEERING_CONFIGS",
        columns=_split_names("steering_type_id steering_type"),
    ),
    Branch(
        name="transmission",
        bridge="VEHICLETOTRANSMISSION",
        config_key="transmissionid",
        view="VIEW_TRANSMISSIONS",
        columns=_split_names(
            """transmission_base_id transmission_type_id transmission_control_type_id
            transmission_num_speeds_id transmission_mfr_code_id transmission_elec_controlled_id
            transmission_mfr_id transmission_type transmission_control_type
            transmission_num_speeds transmission_mfr_code transmission_elec_controlled
            transmission_mfr"""
        ),
    ),
)
BRANCH_BY_NAME = {branch.name: branch for branch in BRANCHES}
BRANCH_NAMES = tuple(BRANCH_BY_NAME)
LINK_COLUMNS = ("link_id", "branch", "vehicle_id", "config_id", "source")


def _build_wide_columns() -> tuple[str, ...]:
    """Return the wide table's 97 columns, with the bed and body keys adjacent."""
    bed, body, *other_branches = BRANCHES
    columns = ["vehicleid", *VEHICLE_COLUMNS, bed.config_key, body.config_key]
    columns += [*bed.columns, *body.columns]
    for branch in other_branches:
        columns += [branch.config_key, *branch.columns]
    return tuple(columns)


WIDE_COLUMNS = _build_wide_columns()


@dataclass(frozen=True)
class VehicleTables:
    """The wide table's 21 source relations, with bridges and views unioned across branches.

    ``hub`` has ``id`` and ``VEHICLE_COLUMNS``. ``links`` has ``LINK_COLUMNS``. ``configs`` has
    ``branch``, ``id`` and the columns of all branches. Both contain only the ten known branches.
    All values are strings, and ids may be null or duplicated.
    """

    hub: DataFrame
    links: DataFrame
    configs: DataFrame

    def restricted_to(self, branches: Iterable[Branch]) -> VehicleTables:
        """Filter links and configurations to the given branches, leaving the hub unchanged."""
        predicate = F.col("branch").isin([branch.name for branch in branches])
        return VehicleTables(
            self.hub, self.links.where(predicate), self.configs.where(predicate)
        )

    def links_of(self, *branches: str) -> DataFrame:
        """Return the links for the given branches."""
        return self.links.where(F.col("branch").isin(*branches))

    def configs_of(self, *branches: str) -> DataFrame:
        """Return the given branches' configurations, with ``id`` renamed to ``config_id``."""
        branch_configs = self.configs.where(F.col("branch").isin(*branches))
        return branch_configs.withColumnRenamed("id", "config_id")

    def view_of(self, branch: Branch) -> DataFrame:
        """Return a branch's configuration view: ``id`` and the branch-specific columns."""
        return self.configs.where(f"branch = '{branch.name}'").selectExpr(
            "id", *branch.columns
        )

    def views(self) -> dict[str, DataFrame]:
        """Return the hub and the ten configuration views, keyed by live view name."""
        return {VEHICLE_VIEW: self.hub} | {
            branch.view: self.view_of(branch) for branch in BRANCHES
        }

    def vehicles(self, *columns: str) -> DataFrame:
        """Return the distinct combinations of non-null ``vehicle_id`` and the given hub columns."""
        vehicles_with_id = self.hub.where(F.col("id").isNotNull())
        return vehicles_with_id.select(
            F.col("id").alias("vehicle_id"), *columns
        ).distinct()

    def config_ids(self) -> DataFrame:
        """Return the distinct pairs of ``branch`` and non-null ``config_id`` in the views."""
        configs_with_id = self.configs.where(F.col("id").isNotNull())
        return configs_with_id.select(
            "branch", F.col("id").alias("config_id")
        ).distinct()
