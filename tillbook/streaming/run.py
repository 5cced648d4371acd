"""Command line for the streaming loaders.

    python -m tillbook.streaming.run orders     --landing /landing/orders    --location /shared/shop
    python -m tillbook.streaming.run lines      --landing /landing/lines     --location /shared/shop
    python -m tillbook.streaming.run attendance --landing /landing/punches   --location /shared/people
    python -m tillbook.streaming.run presence   --landing /landing/punches   --location /shared/people
    python -m tillbook.streaming.run forms      --landing /landing/personnel --location /shared/people
    python -m tillbook.streaming.run master     --landing /landing/personnel --location /shared/people

``--once`` processes what has landed and stops; otherwise the loader keeps
running and picks up new files every thirty seconds.
"""

from __future__ import annotations

import argparse

from tillbook.session import build_session
from tillbook.streaming import loaders

LOADERS = {"orders": loaders.start_orders, "lines": loaders.start_lines, "attendance": loaders.start_attendance,
           "presence": loaders.start_presence, "forms": loaders.start_forms, "master": loaders.start_master}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a streaming loader.")
    parser.add_argument("job", choices=list(LOADERS))
    parser.add_argument("--landing", required=True, help="folder where new files land")
    parser.add_argument("--location", required=True, help="shared folder for progress and tables")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--once", action="store_true", help="process what landed, then stop")
    args = parser.parse_args(argv)
    source = loaders.StreamSource(args.landing, max_files_per_trigger=args.max_files)
    LOADERS[args.job](build_session(), source, args.location, available_now=args.once).awaitTermination()


if __name__ == "__main__":
    main()
