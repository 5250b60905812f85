from hearthfeed.cli import main

raise SystemExit(main())
